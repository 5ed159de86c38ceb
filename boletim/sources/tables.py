"""Reading the landing tables by name.

Every table is one Parquet dataset `<folder>/<name>.parquet`.  Reads are
lazy: Catalyst prunes columns and pushes filters into the scan of
whatever the job finally selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXAM = "exam_results"
CENSUS = "school_census"
MUNICIPALITIES = "municipality_map"
GRANTS = "board_grants"
ACCESS_LOG = "report_access_log"
LANDED = "landed_files"
MANIFEST = "file_manifest"
LOCATIONS = "school_locations"
COSTS = "intervention_costs"
STEPS = "pipeline_steps"
VIEWS = "saved_views"
ERASURES = "erasure_requests"
LANDED_CENSUS = "landed_census_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def exam(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXAM)


def census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS)


def municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MUNICIPALITIES)


def grants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GRANTS)


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_LOG)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST)
