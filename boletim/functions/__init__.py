"""Column expressions: score cleaning, facility flags, aliases, pseudonyms, text folding."""

from boletim.functions.columns import (
    CENSUS_MUNICIPALITY_ALIASES,
    CENSUS_SCHOOL_ALIASES,
    EXAM_MUNICIPALITY_ALIASES,
    FACILITY_FLAGS,
    FACILITY_TRUE_TOKENS,
    NETWORK_NAMES,
    SCORE_COLUMNS,
    SOCIO_BOUNDS,
    SUBJECTS,
    band_start,
    clean_score,
    exam_municipality,
    facility_flag,
    first_present,
    folded_facility_flag,
    integer_or_null,
    mean_of_present,
    network_name,
    present,
    pseudonym,
    socio_row_index,
)
from boletim.functions.text import fold_python, fold_text

__all__ = [
    "CENSUS_MUNICIPALITY_ALIASES",
    "CENSUS_SCHOOL_ALIASES",
    "EXAM_MUNICIPALITY_ALIASES",
    "FACILITY_FLAGS",
    "FACILITY_TRUE_TOKENS",
    "NETWORK_NAMES",
    "SCORE_COLUMNS",
    "SOCIO_BOUNDS",
    "SUBJECTS",
    "band_start",
    "clean_score",
    "exam_municipality",
    "facility_flag",
    "first_present",
    "fold_python",
    "fold_text",
    "folded_facility_flag",
    "integer_or_null",
    "mean_of_present",
    "network_name",
    "present",
    "pseudonym",
    "socio_row_index",
]
