"""Jobs that write: published profile, candidate table, merges, exports, gated loads.

Every written table goes to a fresh folder of this run under the
session's shared checkpoint folder (see `boletim.sources.storage`), and
each job returns what it wrote, read back, so a caller sees exactly what
a reader of the table will see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from boletim.operators import corrections, explore, marts, merge, privacy, quality, stats
from boletim.plans.marts import load_school_mart
from boletim.sources import tables
from boletim.sources.csv_files import read_csv_back, write_csv
from boletim.sources.parquet_files import write_partitioned
from boletim.sources.storage import path_exists, run_folder, write_text

PROFILE_TABLE = "boletim_school_profile"

# Public salt for trying the jobs out; a real load names its own secret file.
DEMO_SALT = "boletim-demo-salt"


def salt_column(spark: SparkSession, salt_file: str | None) -> Column:
    """The salt in `salt_file`; without one, the public demonstration salt."""
    if salt_file is None:
        salt_file = run_folder(spark, "demo_salt") + "/salt"
        write_text(spark, salt_file, DEMO_SALT)
    return privacy.read_secret(spark, salt_file)


def publish_profile(spark: SparkSession, exam: DataFrame, census: DataFrame, table: str | None = None) -> str:
    """Write the school-year profile as Parquet partitioned by year; return its path.

    With a table name it is also registered in the catalog at that path,
    and cached reads of the table are refreshed after the load.
    """
    path = run_folder(spark, "school_profile") + "/profile"
    # adaptive execution splits large years over tasks and joins small ones
    profile = marts.school_profile(exam, census).hint("rebalance", "ano")
    if table is None:
        write_partitioned(profile, path, ("ano",), cluster=False)
        return path
    (
        profile.write.mode("overwrite")
        .option("path", path)
        .option("compression", "snappy")
        .partitionBy("ano")
        .saveAsTable(table)
    )
    spark.catalog.refreshTable(table)
    return path


PROFILE_SCHEMA = StructType(
    [
        StructField("co_escola", StringType()),
        StructField("nome", StringType()),
        StructField("codigo_municipio", StringType()),
        StructField("nome_municipio", StringType()),
        StructField("diretoria", StringType()),
        StructField("rede", StringType()),
        StructField("has_lab", IntegerType()),
        StructField("has_library", IntegerType()),
        StructField("has_internet", IntegerType()),
        StructField("infra_index", IntegerType()),
        StructField("avg_mt", DoubleType()),
        StructField("avg_cn", DoubleType()),
        StructField("avg_ch", DoubleType()),
        StructField("avg_lc", DoubleType()),
        StructField("avg_redacao", DoubleType()),
        StructField("count_inscritos", LongType()),
        StructField("socio_index", DoubleType()),
        StructField("ano", IntegerType()),
    ]
)


def read_profile(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """The published profile, reading only the partitions of the listed years."""
    df = spark.read.schema(PROFILE_SCHEMA).parquet(path)
    if years is not None:
        df = df.where(F.col("ano").isin(list(years)))
    return df.select(*marts.PROFILE_COLUMNS)


def school_profile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile as a catalog table partitioned by year and return the table."""
    publish_profile(spark, tables.exam(spark, data_dir), tables.census(spark, data_dir), PROFILE_TABLE)
    return spark.table(PROFILE_TABLE).select(*marts.PROFILE_COLUMNS)


# ---------------------------------------------------------------------------
# Candidate table, sample and retention
# ---------------------------------------------------------------------------


def build_students(spark: SparkSession, exam: DataFrame, salt_file: str | None) -> str:
    """Write the pseudonymised candidate table partitioned by year; return its path."""
    path = run_folder(spark, "students") + "/students"
    write_partitioned(privacy.students_table(exam, salt_column(spark, salt_file)), path, ("ano",), cluster=False)
    return path


def students_table_build(spark: SparkSession, data_dir: str, salt_file: str | None = None) -> DataFrame:
    """Build and write the candidate table; return it read back."""
    path = build_students(spark, tables.exam(spark, data_dir), salt_file)
    return spark.read.parquet(path).select(*privacy.STUDENT_COLUMNS)


def anonymized_sample(spark: SparkSession, data_dir: str, salt_file: str | None = None) -> DataFrame:
    """The 100 smallest hashed ids of each year with their scores."""
    return privacy.anonymized_sample(tables.exam(spark, data_dir), salt_column(spark, salt_file), 100)


def k_anonymous_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write the candidate scores that may be released without ids, partitioned by year; return them read back."""
    path = run_folder(spark, "candidate_release") + "/scores"
    release = privacy.k_anonymous_release(tables.exam(spark, data_dir), k)
    write_partitioned(release, path, ("ano",), cluster=False)
    return spark.read.parquet(path).select(release.columns)


def _drop_partitions(spark: SparkSession, table_path: str, column: str, keep) -> list[str]:
    """Delete partition folders `column=value` of a table this run wrote, unless `keep(value)`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(conf)
    dropped = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            value = name.split("=", 1)[1]
            if not keep(value):
                fs.delete(status.getPath(), True)
                dropped.append(name)
    return dropped


def apply_retention(
    spark: SparkSession, data_dir: str, as_of_year: int = 2023, keep_years: int = 5, salt_file: str | None = None
) -> DataFrame:
    """Write the candidate table, drop its expired year partitions, return what remains."""
    path = build_students(spark, tables.exam(spark, data_dir), salt_file)
    cutoff = as_of_year - keep_years
    _drop_partitions(spark, path, "ano", lambda v: v.isdigit() and int(v) > cutoff)
    kept = spark.read.parquet(path)
    return privacy.apply_retention(kept, as_of_year, keep_years).select(
        "aluno_anon_id", "ano", "CO_ESCOLA", "source_file", "ingested_at"
    )


def candidate_erasure(spark: SparkSession, data_dir: str, salt_file: str | None = None) -> DataFrame:
    """Erase candidates on request: write the candidate table and the mart without them, and report each request."""
    exam, census = tables.exam(spark, data_dir), tables.census(spark, data_dir)
    requests = tables.read_table(spark, data_dir, tables.ERASURES)
    remaining = corrections.without_erased(exam, requests)
    build_students(spark, remaining, salt_file)
    load_school_mart(remaining, census, run_folder(spark, "erased_mart") + "/mart")
    return corrections.erasure_report(exam, census, requests)


def publication_changes(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2022, 7, 1), after: datetime | None = None
) -> DataFrame:
    """Published school figures that deliveries after a moment added or changed."""
    return corrections.publication_changes(tables.exam(spark, data_dir), tables.census(spark, data_dir), before, after)


def pseudonymize_id(spark: SparkSession, data_dir: str, salt_file: str | None = None) -> DataFrame:
    """Every exam row with its salted hashed registration number, id column removed."""
    exam = tables.exam(spark, data_dir)
    return privacy.pseudonymize_id(exam, salt_column(spark, salt_file)).select("aluno_anon_id", "ano", "CO_ESCOLA")


# ---------------------------------------------------------------------------
# Merges
# ---------------------------------------------------------------------------


def _merge_into(
    spark: SparkSession, target: str, batch: DataFrame, merged: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> DataFrame:
    """Merge a batch into the table at `target` and return the table's new state.

    Each merge writes a whole new state beside the last one, so readers of the
    last one are not disturbed and a merge that fails leaves it in force.
    """
    number = 1
    while path_exists(spark, f"{target}/load={number}/_SUCCESS"):
        number += 1
    before = spark.read.parquet(f"{target}/load={number - 1}") if number > 1 else None
    write_partitioned(merged(before, batch), f"{target}/load={number}", ("ano",), cluster=False)
    return spark.read.parquet(f"{target}/load={number}")


def census_release_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the census releases into the school-year dimension kept at `target`, by default a new one."""
    census = tables.census(spark, data_dir)
    target = target or run_folder(spark, "census_dimension") + "/state"
    return merge.census_dimension(_merge_into(spark, target, census, merge.merge_census_releases), census.columns)


def exam_correction_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the delivered exam rows and corrections to the staged exam rows kept at `target`, by default new ones."""
    exam = tables.exam(spark, data_dir)
    target = target or run_folder(spark, "exam_current") + "/state"
    return merge.exam_current(_merge_into(spark, target, exam, merge.merge_exam_corrections), exam.columns)


# ---------------------------------------------------------------------------
# Quality-gated load and lineage
# ---------------------------------------------------------------------------


def gated_load(exam: DataFrame, census: DataFrame, folder: str) -> DataFrame:
    """Run the checks, keep the report with the run, and write the mart only if all pass."""
    report = quality.quality_gate(exam, census)
    report_path = f"{folder}/quality_report"
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    written = report.sparkSession.read.parquet(report_path)
    failed = written.where(~F.col("passed")).limit(1).count()
    if failed == 0:
        load_school_mart(exam, census, f"{folder}/mart")
    return written


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the inputs and load the mart only when every check passes; return the report."""
    folder = run_folder(spark, "gated_load")
    return gated_load(tables.exam(spark, data_dir), tables.census(spark, data_dir), folder)


def lineage_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Append this load's lineage rows to the table at `history` (by default a new one) and return the history.

    Only files that the history lacks, or last recorded with other figures,
    are appended, so repeating a load changes nothing.
    """
    path = history or run_folder(spark, "lineage") + "/history"
    files = quality.delivered_files(tables.exam(spark, data_dir))
    if path_exists(spark, f"{path}/_SUCCESS"):
        files = files.exceptAll(quality.lineage_history(spark.read.parquet(path)).select(*files.columns))
    files.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return quality.lineage_history(spark.read.parquet(path))


# ---------------------------------------------------------------------------
# Scoped serving and exports
# ---------------------------------------------------------------------------

DEMO_ROLES = ("board_norte", "board_sul")

ACCESS_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("user_id", LongType()),
        StructField("user_role", StringType()),
        StructField("report", StringType()),
        StructField("query_string", StringType()),
        StructField("accessed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)


def scoped_aggregates_for(
    spark: SparkSession,
    profile: DataFrame,
    grants: DataFrame,
    roles: Sequence[str],
    ano: int,
    municipio: str | None,
    access_log_path: str,
    user_id: int | None = None,
) -> DataFrame:
    """Per-school aggregates of one year limited to the roles' boards; the access is added to the log."""
    rows = profile.where(F.col("ano") == ano)
    if municipio is not None:
        rows = rows.where(F.col("codigo_municipio") == str(municipio))
    scoped = privacy.role_scope(rows, grants, roles).select(
        "co_escola",
        "nome",
        "codigo_municipio",
        "diretoria",
        *[f"avg_{s}" for s in ("mt", "cn", "ch", "lc", "redacao")],
        "infra_index",
        "socio_index",
        "count_inscritos",
    )
    query = f"ano={ano}" + (f"&municipio={municipio}" if municipio else "")
    now = datetime.now(UTC).replace(tzinfo=None)
    entry = (uuid.uuid4().int >> 65, user_id, ",".join(roles), "aggregates", query, now, now)
    spark.createDataFrame([entry], ACCESS_SCHEMA).coalesce(1).write.mode("append").parquet(access_log_path)
    return scoped


def scoped_aggregates(
    spark: SparkSession, data_dir: str, ano: int | None = None, municipio: str | None = None, access_log: str | None = None
) -> DataFrame:
    """Aggregates of a year, by default the latest, as the northern and southern board roles may see them.

    The access is added to the log table at `access_log`, by default a new one.
    """
    exam, census = tables.exam(spark, data_dir), tables.census(spark, data_dir)
    ano = ano or census.agg(F.max("ano")).first()[0]
    log_path = access_log or run_folder(spark, "access_log") + "/report_access_log"
    return scoped_aggregates_for(
        spark,
        marts.school_profile(exam, census),
        tables.grants(spark, data_dir),
        DEMO_ROLES,
        ano,
        municipio,
        log_path,
    )


def role_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current school-years visible to the northern and southern board roles."""
    cur = marts.current_schools(tables.census(spark, data_dir)).select(
        "co_escola", "ano", "codigo_municipio", "diretoria"
    )
    return privacy.role_scope(cur, tables.grants(spark, data_dir), DEMO_ROLES)


PLAN_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("co_escola", StringType()),
        StructField("nome", StringType()),
        StructField("action", StringType()),
        StructField("gain_per_student", DoubleType()),
        StructField("count_inscritos", LongType()),
        StructField("priority", DoubleType()),
    ]
)


def export_plan(plan: DataFrame, path: str) -> DataFrame:
    """Write the plan as one CSV file in position order, read it back and check it matches.

    The plan is computed once and kept by a checkpoint, so that both sides of
    the comparison hold the same digits.
    """
    plan = plan.checkpoint()
    write_csv(plan.orderBy("position"), path, single_file=True)
    back = read_csv_back(plan.sparkSession, path, PLAN_SCHEMA)
    if not (plan.exceptAll(back).isEmpty() and back.exceptAll(plan).isEmpty()):
        raise RuntimeError(f"exported plan at {path} does not read back equal to the plan")
    return back


def intervention_plan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest year's intervention plan as CSV and return it read back."""
    exam, census = tables.exam(spark, data_dir), tables.census(spark, data_dir)
    ano = census.agg(F.max("ano")).first()[0]
    plan = stats.prioritize_interventions(marts.school_profile(exam, census), ano).select(*PLAN_SCHEMA.fieldNames())
    return export_plan(plan, run_folder(spark, "exports") + "/intervention_plan")


EXPORT_SCHEMA = StructType(
    [
        StructField("co_escola", StringType()),
        StructField("ano", IntegerType()),
        StructField("nome", StringType()),
        StructField("rede", StringType()),
        StructField("diretoria", StringType()),
        StructField("codigo_municipio", StringType()),
        StructField("avg_mt", DoubleType()),
        StructField("avg_cn", DoubleType()),
        StructField("avg_ch", DoubleType()),
        StructField("avg_lc", DoubleType()),
        StructField("avg_redacao", DoubleType()),
        StructField("count_inscritos", LongType()),
        StructField("infra_index", IntegerType()),
        StructField("socio_index", DoubleType()),
    ]
)


def export_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the demonstration dashboard view as CSV files and return them read back."""
    from boletim.plans.dashboard import DEMO_FILTERS

    exam, census = tables.exam(spark, data_dir), tables.census(spark, data_dir)
    view = explore.dashboard_filter(marts.current_schools(census), marts.exam_rows(exam), **DEMO_FILTERS)
    path = run_folder(spark, "exports") + "/dashboard_view"
    write_csv(view, path)
    return read_csv_back(spark, path, EXPORT_SCHEMA)
