"""Partitioned Parquet output and partition-pruned reads of it."""

from __future__ import annotations

import re

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.sources.storage import path_exists

DEFAULT_PARTITIONS = ("ano", "codigo_municipio")


def partition_columns(df: DataFrame, wanted: Sequence[str] = DEFAULT_PARTITIONS) -> list[str]:
    """The wanted partition columns that exist; raises when none does."""
    cols = [c for c in wanted if c in df.columns]
    if not cols:
        raise ValueError(f"none of the partition columns {list(wanted)} is in the output")
    return cols


# Opening files takes most of the time when folders are small, so a task gets far fewer bytes than usual.
FOLDER_TASK_BYTES = "32k"
SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


# So many files may be open in a task that writes unsorted rows; it sorts those of further partitions.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = "32"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    """A session setting that holds for the writes inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = DEFAULT_PARTITIONS,
    mode: str = "overwrite",
    compression: str = "snappy",
    cluster: bool = True,
    max_records_per_file: int = 5_000_000,
) -> list[str]:
    """Write Snappy Parquet partitioned by the given columns that exist.

    Overwrite is dynamic: only the partitions present in `df` are replaced,
    so loading one year or municipality never erases the others.

    `cluster` suits outputs of one row per school or school-year: rows are
    gathered by the partition columns, so each partition folder gets one
    file, or a few if it is large.  The number of tasks follows from the
    measured size of the rows while the job runs.  Large
    candidate-level tables use `cluster=False`: no shuffle and no sort, each
    task keeps one file open per value it holds, so its memory does not grow
    with its rows, and a year holding a third of the rows is still written by
    every task.  Files are capped at `max_records_per_file` rows either way.
    """
    cols = partition_columns(df, partition_by)
    spark = df.sparkSession
    if cluster:
        df = df.hint("rebalance", *cols).sortWithinPartitions(*cols)
    # Into a new folder, replacing nothing, files are committed in place
    # instead of being staged and moved partition by partition.
    overwrite = "dynamic" if mode != "overwrite" or path_exists(spark, path) else "static"
    open_files = "0" if cluster else MOST_OPEN_FILES
    with _setting(spark, SMALLEST_TASK, FOLDER_TASK_BYTES), _setting(spark, OPEN_FILES, open_files):
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", overwrite)
            .option("compression", compression)
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*cols)
            .parquet(path)
        )
    return cols


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    filters: dict[str, Sequence] | None = None,
) -> DataFrame:
    """Read a partitioned Parquet dataset touching only the listed partition values.

    The schema is always given, so partition values keep their declared
    type: a municipality `0012` stays the text `0012`.  Each filter becomes
    a partition filter.  When the filters name values of the leading
    partition columns, only those folders are listed (a path glob), so the
    cost of a read does not grow with the number of partitions on disk.
    """
    filters = {k: v for k, v in (filters or {}).items() if v is not None}
    df = _scan(spark, path, schema, filters)
    for column, values in filters.items():
        df = df.where(F.col(column).isin(list(values)))
    return df.select(*schema.fieldNames())


_GLOB_SAFE = re.compile(r"^[A-Za-z0-9_.-]+$")


def _partition_glob(path: str, schema: StructType, filters: dict[str, Sequence]) -> str | None:
    """A glob over the folders of the filtered leading partition columns, when one is safe."""
    names = schema.fieldNames()
    parts = []
    for column in [c for c in names if c in filters]:
        values = [str(v) for v in filters[column]]
        if not values or not all(_GLOB_SAFE.match(v) for v in values):
            break
        parts.append(f"{column}={{{','.join(sorted(set(values)))}}}")
    if not parts:
        return None
    return path.rstrip("/") + "/" + "/".join(parts)


def _scan(spark: SparkSession, path: str, schema: StructType, filters: dict[str, Sequence]) -> DataFrame:
    glob = _partition_glob(path, schema, filters) if filters else None
    if glob is None or not _leading(schema, filters):
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(glob)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _leading(schema: StructType, filters: dict[str, Sequence]) -> bool:
    """True when the filtered columns are the first partition folders of the layout."""
    partition_order = [c for c in schema.fieldNames() if c in ("ano", "codigo_municipio")]
    filtered = [c for c in partition_order if c in filters]
    return bool(filtered) and partition_order[: len(filtered)] == filtered
