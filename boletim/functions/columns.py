"""Column rules shared by every job.

Raw exam and census files arrive as text whose column names drift from
year to year.  These helpers turn that text into typed values with
built-in Spark expressions only, so every rule stays inside whole-stage
code generation and runs the same way on one core or a thousand.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five exam subjects and the raw column holding each score.
SUBJECTS: tuple[str, ...] = ("mt", "cn", "ch", "lc", "redacao")
SCORE_COLUMNS: dict[str, str] = {
    "mt": "NU_NOTA_MT",
    "cn": "NU_NOTA_CN",
    "ch": "NU_NOTA_CH",
    "lc": "NU_NOTA_LC",
    "redacao": "NU_NOTA_REDACAO",
}

# Raw facility texts that mean "the school has it"; compared exactly,
# so case and surrounding spaces matter ("sim" and " 1" read as 0).
FACILITY_TRUE_TOKENS: tuple[str, ...] = ("1", "SIM", "S", "True", "true")

# Census facility columns and the 0/1 flag each one becomes.
FACILITY_FLAGS: dict[str, str] = {
    "LABORATORIO_CIENCIAS": "has_lab",
    "BIBLIOTECA": "has_library",
    "INTERNET": "has_internet",
}

# Accepted names of one logical column, in priority order.
EXAM_MUNICIPALITY_ALIASES: tuple[str, ...] = (
    "CO_MUNICIPIO_INSCRICAO",
    "CO_MUNICIPIO_PROVA",
    "CO_MUNICIPIO",
)
CENSUS_MUNICIPALITY_ALIASES: tuple[str, ...] = (
    "CO_MUNICIPIO",
    "CO_MUNICIPIO_ESCOLA",
    "COD_MUNICIPIO",
)
CENSUS_SCHOOL_ALIASES: tuple[str, ...] = ("CO_ESCOLA", "CO_ENTIDADE")

# Administrative network codes of TP_DEPENDENCIA and their names.
NETWORK_NAMES: dict[str, str] = {
    "1": "federal",
    "2": "estadual",
    "3": "municipal",
    "4": "privada",
}

# Socio-economic answers and their default bounds (low, high).
SOCIO_BOUNDS: dict[str, tuple[int, int]] = {
    "SOCIO_RENDA": (0, 16),
    "SOCIO_ESCOLARIDADE": (0, 8),
}

DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_score(c: str | Column) -> Column:
    """Score text as a double: trimmed digits with an optional `.` fraction.

    Comma decimals, NaN, infinity, `n/a` and empty text give NULL; a real
    zero stays 0.  Never raises, even with ANSI mode on.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def integer_or_null(c: str | Column) -> Column:
    """Trimmed integer text as an int; anything else, and what does not fit an int, is NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def facility_flag(c: str | Column) -> Column:
    """1 when the raw value is exactly one of the true tokens, else 0 (NULL too)."""
    return F.when(_col(c).cast("string").isin(*FACILITY_TRUE_TOKENS), 1).otherwise(0).cast("int")


def folded_facility_flag(c: str | Column) -> Column:
    """Lenient reading of a facility value: trimmed and lower-cased before matching."""
    folded = F.lower(F.trim(_col(c).cast("string")))
    lenient = sorted({t.lower() for t in FACILITY_TRUE_TOKENS})
    return F.when(folded.isin(*lenient), 1).otherwise(0).cast("int")


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Names from `names` that exist in `df`, in the given order."""
    have = set(df.columns)
    return [n for n in names if n in have]


def first_present(df: DataFrame, aliases: Sequence[str], what: str) -> str:
    """The first alias that exists in `df`; raises ValueError when none does."""
    found = present(df, aliases)
    if not found:
        raise ValueError(f"no {what} column: expected one of {', '.join(aliases)}")
    return found[0]


def exam_municipality(df: DataFrame) -> Column:
    """Municipality a candidate counts in: registration, else exam venue.

    Row by row, the first non-NULL value among the present aliases, so a
    delivery that lacks the registration column falls back to the venue.
    """
    found = present(df, EXAM_MUNICIPALITY_ALIASES)
    if not found:
        raise ValueError(
            "no exam municipality column: expected one of "
            + ", ".join(EXAM_MUNICIPALITY_ALIASES)
        )
    cols = [F.col(n).cast("string") for n in found]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def pseudonym(c: str | Column, salt: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 salt followed by the value; NULL stays NULL.

    A salt given as text shows in plans and logs; see `privacy.read_secret`.
    """
    salt = F.lit(salt) if isinstance(salt, str) else salt
    return F.sha2(F.concat(salt, _col(c).cast("string")), 256)


def network_name(c: str | Column) -> Column:
    """Network name for a TP_DEPENDENCIA code, NULL for anything else."""
    mapping = F.create_map(*[F.lit(x) for kv in NETWORK_NAMES.items() for x in kv])
    return F.element_at(mapping, _col(c).cast("string"))


def socio_row_index(bounds: dict[str, tuple[int, int]] | None = None) -> Column:
    """Mean of a candidate's available answers, each scaled to 0-1 by its bounds.

    An answer is available when its trimmed text is an integer within the
    bounds; NULL when no answer is.
    """
    bounds = bounds or SOCIO_BOUNDS
    scaled = []
    for name, (low, high) in bounds.items():
        v = integer_or_null(name)
        scaled.append(
            F.when(v.between(low, high), (v - F.lit(low)) / F.lit(float(high - low)))
        )
    total = sum((F.coalesce(s, F.lit(0.0)) for s in scaled), F.lit(0.0))
    n = sum((F.when(s.isNotNull(), 1).otherwise(0) for s in scaled), F.lit(0))
    return F.when(n > 0, total / n)


def mean_of_present(cols: Sequence[Column]) -> Column:
    """Mean of the non-NULL values among `cols`; NULL when all are NULL."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.when(n > 0, total / n)


def band_start(c: str | Column, edges: Sequence[float]) -> Column:
    """Largest edge <= value (left-closed bands); NULL below the first edge or for NULL."""
    edges = sorted(edges)
    v = _col(c)
    out = F.lit(None)
    for e in edges:
        out = F.when(v >= F.lit(e), F.lit(e)).otherwise(out)
    return out
