"""Streaming sources and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boletim.sources.storage import path_exists

__all__ = ["binary_file_stream", "path_exists", "run_available", "table_stream"]


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a stream of newly arriving Parquet files.

    The table is one file or a folder of part files called `<name>.parquet`;
    new deliveries land in that folder.  The schema is taken from the files
    already there, so the stream never infers it per batch.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may be a file; a plain path must be a folder.
    return reader.parquet(path.removesuffix("t") + "[t]")


def binary_file_stream(spark: SparkSession, landing_path: str, glob: str = "*") -> DataFrame:
    """Raw files landing under a folder, one row per new file with its bytes."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(landing_path)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with `availableNow` and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
