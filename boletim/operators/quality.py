"""Data quality checks, lineage, access audit and dataset metadata.

Checks never remove rows; they measure.  Each one is a single aggregate
(or a key-only shuffle followed by a small join), so checking a table
costs about one scan of the columns it looks at.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import SCORE_COLUMNS, clean_score, exam_municipality

EXAM_KEY = ("NU_INSCRICAO", "ano")
CENSUS_KEY = ("CO_ENTIDADE", "ano")


def _null_test(df: DataFrame, column: str):
    if column in SCORE_COLUMNS.values():
        return clean_score(column).isNull()
    return F.col(column).isNull()


def check_nulls(df: DataFrame, thresholds: Mapping[str, float] | None = None, default: float = 0.05) -> DataFrame:
    """Null rate of every column against its threshold; scores count as NULL after cleaning.

    One pass: a single aggregate counts the NULLs of all columns at once.
    """
    thresholds = dict(thresholds or {})
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_null_test(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    long = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("ordinal"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").alias("null_count"),
                        F.lit(float(thresholds.get(c, default))).alias("threshold"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("c"),
    )
    rate = F.try_divide(F.col("c.null_count").cast("double"), F.col("_rows"))
    return long.select(
        F.col("c.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("c.null_count").alias("null_count"),
        rate.alias("null_rate"),
        F.col("c.threshold").alias("threshold"),
        F.coalesce(rate <= F.col("c.threshold"), F.lit(True)).alias("passed"),
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values found on more than one row, with their number of rows.

    Only the key columns are shuffled, and combined before the shuffle.
    """
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def duplicate_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repeated keys with their row count and number of different rows among them.

    Whole rows are compared only for the repeated keys, which a semi join
    picks out first, so the full-width shuffle touches few rows.
    """
    dups = repeated_keys(df, key)
    suspects = df.join(dups.select(*key), list(key), "left_semi")
    distinct_rows = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    versions = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return dups.join(versions, list(key))


def check_duplicates(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Repeated (NU_INSCRICAO, ano) and (CO_ENTIDADE, ano) keys, without removing anything."""
    e = duplicate_report(exam, EXAM_KEY).select(
        F.lit("exam_results").alias("table_name"),
        F.col("NU_INSCRICAO").alias("code"),
        "ano",
        "occurrences",
        "distinct_rows",
    )
    c = duplicate_report(census, CENSUS_KEY).select(
        F.lit("school_census").alias("table_name"),
        F.col("CO_ENTIDADE").alias("code"),
        "ano",
        "occurrences",
        "distinct_rows",
    )
    return e.unionByName(c)


def count_reconciliation(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Per year, exam rows split into matched, no school, unknown school and other municipality.

    Exam rows are first reduced to counts per (year, school, municipality),
    so the joins that classify them touch one row per combination.
    """
    counts = exam.groupBy(
        "ano", F.col("CO_ESCOLA").alias("co_escola"), exam_municipality(exam).alias("municipio")
    ).agg(F.count(F.lit(1)).alias("n"))
    known = census.select(F.col("CO_ENTIDADE").alias("co_escola"), "ano").distinct().withColumn("_known", F.lit(True))
    places = (
        census.select(F.col("CO_ENTIDADE").alias("co_escola"), "ano", F.col("CO_MUNICIPIO").alias("municipio"))
        .distinct()
        .withColumn("_here", F.lit(True))
    )
    c = counts.join(known, ["co_escola", "ano"], "left").join(places, ["co_escola", "ano", "municipio"], "left")
    no_school = F.col("co_escola").isNull()
    unknown = ~no_school & F.col("_known").isNull()
    other = ~no_school & F.col("_known").isNotNull() & F.col("_here").isNull()
    matched = ~no_school & F.col("_here").isNotNull()
    n = F.col("n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return c.groupBy("ano").agg(
        F.sum(n).cast("long").alias("exam_rows"),
        total(matched).alias("matched"),
        total(no_school).alias("no_school"),
        total(unknown).alias("unknown_school"),
        total(other).alias("other_municipality"),
    )


DEFAULT_NULL_LIMITS = {
    "NU_NOTA_CN": 0.3,
    "NU_NOTA_CH": 0.3,
    "NU_NOTA_LC": 0.3,
    "NU_NOTA_MT": 0.3,
    "NU_NOTA_REDACAO": 0.3,
    "NU_INSCRICAO": 0.0,
    "CO_MUNICIPIO_PROVA": 0.0,
}


def quality_gate(exam: DataFrame, census: DataFrame, null_limits: Mapping[str, float] | None = None) -> DataFrame:
    """The load's checks as (check, observed, limit, passed) rows.

    Null rates of the limited exam columns, repeated keys in both tables,
    and a reconciliation of exam rows: total minus (no school + school
    found in the census that year + the rest) must be 0.
    """
    limits = dict(DEFAULT_NULL_LIMITS if null_limits is None else null_limits)
    nulls = check_nulls(exam.select(*limits), limits).select(
        F.concat(F.lit("null_rate:"), "column_name").alias("check"),
        F.col("null_rate").alias("observed"),
        F.col("threshold").alias("limit"),
    )
    dup_exam = repeated_keys(exam, EXAM_KEY).agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("duplicate_keys:exam_results").alias("check"), "observed", F.lit(0.0).alias("limit")
    )
    dup_census = repeated_keys(census, CENSUS_KEY).agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("duplicate_keys:school_census").alias("check"), "observed", F.lit(0.0).alias("limit")
    )
    keys = census.select(F.col("CO_ENTIDADE").alias("CO_ESCOLA"), "ano").distinct().withColumn("_found", F.lit(True))
    # rows are counted per school before the join, so candidates without a school are one row a year
    per_school = exam.groupBy("CO_ESCOLA", "ano").agg(F.count(F.lit(1)).alias("_rows"))
    school = F.col("CO_ESCOLA").isNotNull()

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    recon = per_school.join(keys, ["CO_ESCOLA", "ano"], "left").agg(
        rows(F.lit(True)).alias("total"),
        rows(~school).alias("no_school"),
        rows(school & F.col("_found").isNotNull()).alias("found"),
        rows(school & F.col("_found").isNull()).alias("rest"),
    ).select(
        F.lit("reconcile:exam_results").alias("check"),
        (F.col("total") - (F.col("no_school") + F.col("found") + F.col("rest"))).cast("double").alias("observed"),
        F.lit(0.0).alias("limit"),
    )
    report = nulls.unionByName(dup_exam).unionByName(dup_census).unionByName(recon)
    return report.withColumn("passed", F.col("observed") <= F.col("limit"))


def delivered_files(exam: DataFrame, entity: str = "exam_results") -> DataFrame:
    """Per delivered source file: when it was loaded, its rows, candidates and years."""
    files = exam.groupBy("source_file").agg(
        F.min("ingested_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct("NU_INSCRICAO").alias("candidates"),
        F.min("ano").alias("ano_min"),
        F.max("ano").alias("ano_max"),
    )
    return files.select(F.lit(entity).alias("entity"), *files.columns)


def lineage_history(files: DataFrame) -> DataFrame:
    """The load history: recorded files in the order of their loads, each with its latest figures.

    `files` holds rows of `delivered_files` from any number of loads, each with
    the moment `recorded_at`.  Of a file recorded more than once, the latest
    record counts.  The ranking runs over one row per file, a table of delivery
    metadata.
    """
    figures = ("recorded_at", "rows_loaded", "loaded_at", "candidates", "ano_min", "ano_max")
    latest = files.groupBy("entity", "source_file").agg(F.max(F.struct(*figures)).alias("f"))
    order = F.rank().over(Window.partitionBy("entity").orderBy("f.loaded_at")).cast("int")
    return latest.select(
        "entity",
        "source_file",
        "f.loaded_at",
        "f.rows_loaded",
        "f.candidates",
        "f.ano_min",
        "f.ano_max",
        order.alias("run_order"),
    )


def access_audit(log: DataFrame) -> DataFrame:
    """Accesses (distinct events), first and last access per user and report.

    Redelivered copies share a log_id and count once.  The distinct count
    keys its shuffle on the event id too, so a very active user is spread
    over many tasks.
    """
    return log.groupBy("user_id", "report").agg(
        F.count_distinct("log_id").alias("accesses"),
        F.min("accessed_at").alias("first_access"),
        F.max("accessed_at").alias("last_access"),
    )


def dataset_metadata(exam: DataFrame, census: DataFrame, pipeline_version: str) -> DataFrame:
    """Footer facts per source table: records, distinct keys, last update, year span, version."""
    e = exam.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("NU_INSCRICAO", "ano").alias("distinct_keys"),
        F.max("ingested_at").alias("last_update"),
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
    ).select(F.lit("exam_results").alias("table_name"), "*")
    c = census.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("CO_ENTIDADE", "ano").alias("distinct_keys"),
        F.max("updated_at").alias("last_update"),
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
    ).select(F.lit("school_census").alias("table_name"), "*")
    return e.unionByName(c).withColumn("pipeline_version", F.lit(pipeline_version))
