"""Jobs that check and describe the landing tables: quality, reconciliation, audit, metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim import __version__
from boletim.operators import origins, quality
from boletim.sources import tables
from boletim.sources.storage import run_folder


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rate of every exam column against a 5% threshold."""
    return quality.check_nulls(tables.exam(spark, data_dir))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the exam and census tables with their versions."""
    return quality.check_duplicates(tables.exam(spark, data_dir), tables.census(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows per year split by whether and where they count towards a school."""
    return quality.count_reconciliation(tables.exam(spark, data_dir), tables.census(spark, data_dir))


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accesses, first and last access per user and report."""
    return quality.access_audit(tables.access_log(spark, data_dir))


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footer facts of the exam and census tables, with this library's version."""
    return quality.dataset_metadata(tables.exam(spark, data_dir), tables.census(spark, data_dir), __version__)


def data_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table, file and report with all that it came from, by the recorded pipeline steps."""
    steps = tables.read_table(spark, data_dir, tables.STEPS)
    return origins.data_origins(steps, run_folder(spark, "data_origins") + "/pairs")


def orchestrated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh over the landing tables; one row per step."""
    from boletim.plans.refresh import refresh

    return refresh(spark, data_dir)
