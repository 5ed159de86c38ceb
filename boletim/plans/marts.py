"""Jobs that build, write and read the school-year marts.

Each job takes a session and the folder holding the landing tables, runs
with the defaults a scheduled load uses, and returns its result as a
DataFrame (for write jobs, the rows read back from what was written).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from boletim.operators import marts, normalize
from boletim.sources import tables
from boletim.sources.csv_files import observe_row_count, read_csv
from boletim.sources.parquet_files import read_partitions, write_partitioned
from boletim.sources.storage import run_folder

MART_SCHEMA = StructType(
    [
        StructField("CO_ESCOLA", StringType()),
        StructField("has_lab", IntegerType()),
        StructField("has_library", IntegerType()),
        StructField("has_internet", IntegerType()),
        StructField("avg_mt", DoubleType()),
        StructField("avg_cn", DoubleType()),
        StructField("avg_ch", DoubleType()),
        StructField("avg_lc", DoubleType()),
        StructField("avg_redacao", DoubleType()),
        StructField("count_inscritos", LongType()),
        StructField("infra_index", IntegerType()),
        StructField("ano", IntegerType()),
        StructField("codigo_municipio", StringType()),
    ]
)


def load_school_mart(
    exam: DataFrame,
    census: DataFrame,
    output_path: str,
    years: Iterable[int] | None = None,
    municipios: Iterable[str] | None = None,
    row_counts: dict[str, int] | None = None,
) -> list[str]:
    """Build the mart for the chosen years and municipalities and write it.

    Writes Snappy Parquet partitioned by ano and codigo_municipio,
    replacing only the partitions loaded.  Fails before writing when no
    census row is selected, since an empty load would silently leave stale
    partitions in place.  `row_counts` receives the number of exam and census
    rows read, counted while they are loaded.
    """
    selected = normalize.filter_years(normalize.normalize_census(census, municipios), years)
    if selected.isEmpty():
        raise ValueError("no census row matches the chosen years and municipalities")
    exam, exam_count = observe_row_count(exam, "exam")
    census, census_count = observe_row_count(census, "census")
    mart = marts.school_mart(exam, census, years, municipios)
    columns = write_partitioned(mart, output_path, ("ano", "codigo_municipio"))
    if row_counts is not None:
        row_counts |= {**exam_count.get, **census_count.get}
    return columns


def read_mart(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    municipios: Iterable[str] | None = None,
) -> DataFrame:
    """Mart rows of the listed partitions only, codes kept as text."""
    df = read_partitions(
        spark,
        path,
        MART_SCHEMA,
        {"ano": years, "codigo_municipio": None if municipios is None else [str(m) for m in municipios]},
    )
    return df.select(*marts.MART_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over the landing tables
# ---------------------------------------------------------------------------


def school_mart(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = None, municipios: Iterable[str] | None = None
) -> DataFrame:
    """The per-school, per-year mart, by default of all years and municipalities (not written)."""
    return marts.school_mart(tables.exam(spark, data_dir), tables.census(spark, data_dir), years, municipios)


def school_mart_load(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = None, municipios: Iterable[str] | None = None
) -> DataFrame:
    """Build and write the mart, by default for every year and municipality; return it read back."""
    path = run_folder(spark, "school_mart") + "/mart"
    load_school_mart(tables.exam(spark, data_dir), tables.census(spark, data_dir), path, years, municipios)
    return read_mart(spark, path)


def municipality_mart(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = None, municipios: Iterable[str] | None = None
) -> DataFrame:
    """The mart as it is built from exam deliveries without school codes."""
    return marts.municipality_mart(tables.exam(spark, data_dir), tables.census(spark, data_dir), years, municipios)


def normalize_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows of every municipality, normalised for the mart."""
    return normalize.normalize_exam(tables.exam(spark, data_dir))


def normalize_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows of every municipality, with facility flags."""
    return normalize.normalize_census(tables.census(spark, data_dir))


def mart_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full mart, then read back two years of every municipality of one board.

    The chosen partitions are taken from the data (the two latest census
    years and the municipalities whose census rows name the first board in
    text order), so the job exercises pruning on any folder of tables.
    """
    exam, census = tables.exam(spark, data_dir), tables.census(spark, data_dir)
    path = run_folder(spark, "mart_partition_read") + "/mart"
    load_school_mart(exam, census, path)
    years, municipios = _sample_partitions(census)
    return read_mart(spark, path, years, municipios)


def _sample_partitions(census: DataFrame) -> tuple[list[int], list[str]]:
    from pyspark.sql import functions as F

    years = [r.ano for r in census.select("ano").distinct().orderBy(F.desc("ano")).limit(2).collect()]
    board = census.where(F.col("DIRETORIA").isNotNull()).agg(F.min("DIRETORIA")).first()[0]
    municipios = [
        r.CO_MUNICIPIO
        for r in census.where(F.col("DIRETORIA") == board).select("CO_MUNICIPIO").distinct().collect()
    ]
    return years, municipios


def etl_end_to_end(
    spark: SparkSession,
    exam_path: str,
    census_path: str,
    output_path: str,
    years: Iterable[int] | None = None,
    municipios: Iterable[str] | None = None,
    year: int | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    row_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Exam and census CSV deliveries to the partitioned mart, for chosen years and municipalities.

    Both inputs are read as text with a header; `year` stamps deliveries
    that carry no `ano` column.  Returns the loaded partitions read back.
    `row_counts` is filled as by `load_school_mart`.
    """
    exam = read_csv(spark, exam_path, sep=sep, encoding=encoding)
    census = read_csv(spark, census_path, sep=sep, encoding=encoding)
    if year is not None:
        exam = normalize.stamp_year(exam, year)
        census = normalize.stamp_year(census, year)
    else:
        exam = exam.withColumn("ano", exam["ano"].try_cast("int"))
        census = census.withColumn("ano", census["ano"].try_cast("int"))
    load_school_mart(exam, census, output_path, years, municipios, row_counts)
    return read_mart(spark, output_path, years, municipios)


def agg_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score means and candidate count per school, year and exam municipality."""
    return marts.agg_school_year(normalize.normalize_exam(tables.exam(spark, data_dir)))


def agg_municipality_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score means and candidate count per exam municipality and year."""
    return marts.agg_municipality_year(normalize.normalize_exam(tables.exam(spark, data_dir)))
