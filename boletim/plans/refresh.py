"""The designed refresh, end to end, as one job.

verify and parse landed files -> conform to the exam layout -> apply
corrections -> quality gate -> mart -> pseudonymised candidate table ->
published profile -> report sample.  Each step writes its table to this
run's folder; the job returns one row per step with its outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators import marts, merge, privacy
from boletim.operators.normalize import conform_schema
from boletim.plans.ingest import stage_verified
from boletim.plans.publish import build_students, gated_load, publish_profile, salt_column
from boletim.sources import landed as raw
from boletim.sources import tables
from boletim.sources.storage import run_folder


def conform_staged(staged: DataFrame, landed: DataFrame, exam_schema) -> DataFrame:
    """Staged delivery rows in the exam table's layout: file name as source, landing time as load time."""
    loaded = landed.select(F.col("path").alias("source_path"), F.col("modification_time").alias("ingested_at"))
    rows = staged.join(loaded, "source_path").withColumn("source_file", raw.file_base_name(F.col("source_path")))
    return conform_schema(rows, exam_schema)


def refresh(spark: SparkSession, data_dir: str, salt_file: str | None = None) -> DataFrame:
    """Run every step of the refresh and return (step, status, rows, path)."""
    folder = run_folder(spark, "refresh")
    exam, census = tables.exam(spark, data_dir), tables.census(spark, data_dir)
    landed, manifest = tables.landed_files(spark, data_dir), tables.manifest(spark, data_dir)
    steps: list[tuple[str, str, int, str]] = []

    staged = stage_verified(
        landed, manifest, f"{folder}/staged_exam", f"{folder}/quarantine", f"{folder}/checksum_report"
    )
    steps.append(("stage_landed_files", "ok", staged.count(), f"{folder}/staged_exam"))

    incoming = exam.unionByName(conform_staged(staged, landed, exam.schema))
    merge.merge_exam_corrections(None, incoming).write.parquet(f"{folder}/exam_state")
    current_exam = merge.exam_current(spark.read.parquet(f"{folder}/exam_state"), exam.columns).drop("delivery_count")
    steps.append(("apply_corrections", "ok", current_exam.count(), f"{folder}/exam_state"))

    current_census = marts.latest_release(census)
    report = gated_load(current_exam, current_census, folder)
    failed = report.where(~F.col("passed")).count()
    steps.append(("quality_gate", "passed" if failed == 0 else f"failed {failed} checks", report.count(), f"{folder}/quality_report"))
    if failed == 0:
        mart = spark.read.parquet(f"{folder}/mart")
        steps.append(("school_mart", "written", mart.count(), f"{folder}/mart"))
        students_path = build_students(spark, current_exam, salt_file)
        steps.append(("students", "written", spark.read.parquet(students_path).count(), students_path))
        profile_path = publish_profile(spark, current_exam, current_census)
        steps.append(("profile", "published", spark.read.parquet(profile_path).count(), profile_path))
        sample = privacy.anonymized_sample(current_exam, salt_column(spark, salt_file), 100)
        sample.write.mode("overwrite").parquet(f"{folder}/report_sample")
        steps.append(("report_sample", "written", spark.read.parquet(f"{folder}/report_sample").count(), f"{folder}/report_sample"))
    else:
        steps.append(("school_mart", "skipped", 0, ""))
    return spark.createDataFrame(steps, "step string, status string, rows bigint, path string")
