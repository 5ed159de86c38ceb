"""Streaming jobs run over the landing tables until the data available now is processed.

Each job reads its table as a stream of files, runs with
`trigger(availableNow=True)` and a checkpoint in this run's folder, and
returns the resulting table read back.  Run again with the same folders,
a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.sources import tables
from boletim.sources.storage import run_folder
from boletim.streaming import access, exams, live_counts
from boletim.streaming.sources import path_exists, table_stream


def incremental_exam_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed exam file once as rows; return the staged rows."""
    folder = run_folder(spark, "incremental_ingest")
    exams.ingest_landed_files(
        table_stream(spark, data_dir, tables.LANDED),
        f"{folder}/staged",
        f"{folder}/unreadable",
        f"{folder}/checkpoint",
    )
    cols = ["source_path", "ano", "line_no", *exams.INGEST_COLUMNS]
    if not path_exists(spark, f"{folder}/staged"):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in cols)).select(
            "source_path", F.col("ano").cast("int"), F.col("line_no").cast("long"), *exams.INGEST_COLUMNS
        )
    return spark.read.parquet(f"{folder}/staged").select(*cols)


def exam_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exam table read as a stream, one row per delivery; return the staged rows."""
    folder = run_folder(spark, "exam_dedup")
    stream = table_stream(spark, data_dir, tables.EXAM)
    exams.dedup_deliveries(stream, f"{folder}/staged", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/staged").select(*stream.columns)


def streaming_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep school-year candidate counts and maths means current; return the target table."""
    folder = run_folder(spark, "mart_refresh")
    exams.refresh_school_counts(
        table_stream(spark, data_dir, tables.EXAM),
        tables.census(spark, data_dir),
        f"{folder}/candidates",
        f"{folder}/school_counts",
        f"{folder}/checkpoint",
    )
    return exams.counted_schools(spark.read.parquet(f"{folder}/school_counts"))


def live_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts from candidates kept in streaming state; a batch writes only the schools it changes."""
    folder = run_folder(spark, "live_counts")
    live_counts.follow_candidates(table_stream(spark, data_dir, tables.EXAM), f"{folder}/changes", f"{folder}/checkpoint")
    changes = spark.read.schema(f"{live_counts.CHANGE}, batch_id long").parquet(f"{folder}/changes")
    return live_counts.live_school_counts(changes, tables.census(spark, data_dir))


def access_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly access counts from the access log stream, late events set aside."""
    folder = run_folder(spark, "access_stream")
    access.maintain_access_counts(
        table_stream(spark, data_dir, tables.ACCESS_LOG),
        f"{folder}/events",
        f"{folder}/late_events",
        f"{folder}/hourly_counts",
        f"{folder}/checkpoint",
    )
    return spark.read.parquet(f"{folder}/hourly_counts").select(*access.COUNT_COLUMNS)
