"""Normalising raw exam and census rows.

Column names are resolved once, at plan time, from the DataFrame's
schema; the rows are then processed by one filter and one projection,
which Catalyst fuses into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from boletim.functions import (
    CENSUS_MUNICIPALITY_ALIASES,
    CENSUS_SCHOOL_ALIASES,
    FACILITY_FLAGS,
    SCORE_COLUMNS,
    clean_score,
    exam_municipality,
    facility_flag,
    first_present,
    present,
)


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the requested columns that exist, in the requested order."""
    return df.select(*present(df, columns))


def resolve_alias(df: DataFrame, aliases: Sequence[str], canonical: str, what: str) -> DataFrame:
    """Rename the first present alias to `canonical`; raises when none exists."""
    name = first_present(df, aliases, what)
    return df if name == canonical else df.withColumnRenamed(name, canonical)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of `mapping` that exist."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def filter_values(df: DataFrame, column: str | Column, values: Iterable | None) -> DataFrame:
    """Keep rows whose column is one of `values`, compared as text; None keeps all.

    NULL never matches.
    """
    if values is None:
        return df
    col = F.col(column) if isinstance(column, str) else column
    return df.where(col.cast("string").isin([str(v) for v in values]))


def filter_years(df: DataFrame, years: Iterable[int] | None, column: str = "ano") -> DataFrame:
    if years is None:
        return df
    return df.where(F.col(column).isin([int(y) for y in years]))


def cast_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean each present score column in place (see `clean_score`)."""
    return df.withColumns({c: clean_score(c) for c in columns if c in df.columns})


def stamp_year(df: DataFrame, year: int | None) -> DataFrame:
    """Set `ano` to a constant year; None keeps the `ano` the data carries."""
    if year is None:
        if "ano" not in df.columns:
            raise ValueError("no year given and the rows carry no ano column")
        return df.withColumn("ano", F.col("ano").try_cast("int"))
    return df.withColumn("ano", F.lit(int(year)).cast("int"))


def infra_flags(df: DataFrame) -> DataFrame:
    """Append has_lab, has_library, has_internet; a missing source column gives NULL."""
    flags: dict[str, Column] = {}
    for src, flag in FACILITY_FLAGS.items():
        flags[flag] = facility_flag(src) if src in df.columns else F.lit(None).cast("int")
    return df.withColumns(flags)


def infra_index(df: DataFrame) -> DataFrame:
    """Sum of the three flags, NULL counting as 0 (range 0-3)."""
    total = sum(F.coalesce(F.col(f), F.lit(0)) for f in FACILITY_FLAGS.values())
    return df.withColumn("infra_index", total.cast("int"))


EXAM_NORMALIZED_COLUMNS = (
    "codigo_municipio_inscricao",
    "NU_INSCRICAO",
    "CO_ESCOLA",
    "nota_mt",
    "nota_cn",
    "nota_ch",
    "nota_lc",
    "nota_redacao",
    "TP_SEXO",
    "NU_IDADE",
    "ano",
)


def normalize_exam(
    exam: DataFrame,
    municipios: Iterable[str] | None = None,
    year: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Exam rows of the chosen municipalities with clean, renamed scores.

    The exam municipality is the registration municipality, else the
    exam venue.  Scores become `nota_<subject>` doubles; a missing score
    column gives a NULL column.  TP_SEXO and NU_IDADE stay as delivered.
    `keep` names extra raw columns to carry along (for the socio index).
    """
    df = exam.withColumn("codigo_municipio_inscricao", exam_municipality(exam))
    df = filter_values(df, "codigo_municipio_inscricao", municipios)
    df = stamp_year(df, year)
    cols: list[Column] = [F.col("codigo_municipio_inscricao")]
    for name in ("NU_INSCRICAO", "CO_ESCOLA"):
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name))
    for subject, raw in SCORE_COLUMNS.items():
        score = clean_score(raw) if raw in df.columns else F.lit(None).cast("double")
        cols.append(score.alias(f"nota_{subject}"))
    for name in ("TP_SEXO", "NU_IDADE"):
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name))
    cols.append(F.col("ano"))
    cols.extend(F.col(k) for k in keep if k in df.columns and k not in EXAM_NORMALIZED_COLUMNS)
    return df.select(*cols)


def normalize_census(
    census: DataFrame,
    municipios: Iterable[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Census rows of the chosen municipalities with 0/1 facility flags.

    Every input column is kept, the municipality renamed `codigo_municipio`,
    and has_lab, has_library, has_internet appended.
    """
    df = resolve_alias(census, CENSUS_MUNICIPALITY_ALIASES, "codigo_municipio", "census municipality")
    df = filter_values(df, "codigo_municipio", municipios)
    df = infra_flags(df)
    if year is not None or "ano" not in df.columns:
        df = stamp_year(df, year)
    return df


def census_school_key(census: DataFrame) -> DataFrame:
    """Name the census school code CO_ESCOLA, from CO_ESCOLA or CO_ENTIDADE."""
    name = first_present(census, CENSUS_SCHOOL_ALIASES, "census school")
    return census if name == "CO_ESCOLA" else census.withColumnRenamed(name, "CO_ESCOLA")


def conform_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Match a delivery to a target schema by name.

    Names are compared after lower-casing; fields the delivery lacks become
    typed NULLs, extra fields are dropped, and text that does not fit a
    type becomes NULL rather than failing the load.  Stack conformed years
    with `unionByName`.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            col = F.lit(None).cast(field.dataType)
        elif types[src] == field.dataType:
            col = F.col(src)
        else:
            col = _typed(F.col(src), field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def _typed(col: Column, data_type: DataType) -> Column:
    if data_type.simpleString() == "string":
        return col.cast("string")
    return col.cast("string").try_cast(data_type)
