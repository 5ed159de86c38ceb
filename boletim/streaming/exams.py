"""Streaming exam deliveries: incremental file ingestion, de-duplication, a live mart.

All three are restartable: progress lives in a checkpoint folder, and
every write is either Spark's exactly-once file sink or a per-batch
partition overwrite, so a batch retried after a failure replaces its own
output instead of adding to it.  Micro-batches that feed several writes
are persisted for the duration of the batch, so their files are read once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions import clean_score, exam_municipality
from boletim.operators import merge
from boletim.operators.marts import current_schools
from boletim.sources import landed as raw
from boletim.streaming.sources import path_exists, run_available

INGEST_COLUMNS = ("NU_INSCRICAO", "CO_ESCOLA", "NU_NOTA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_REDACAO")


def ingest_landed_files(
    files: DataFrame,
    table_path: str,
    unreadable_path: str,
    checkpoint: str,
    columns=INGEST_COLUMNS,
) -> None:
    """Stage each newly landed raw file once as rows, until the files available now are done.

    `files` is a stream with `path` and `content` (a binaryFile stream, or
    the landing table read as a stream).  Rows go to a Parquet table
    partitioned by year and micro-batch; files that cannot be opened go to
    a side table.  A restart resumes from the checkpoint; a retried batch
    overwrites only its own partitions.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _stage_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _stage_batch(batch: DataFrame, batch_id: int) -> None:
        rows = raw.parse_landed(batch, columns).select(
            F.col("path").alias("source_path"),
            raw.year_from_path(F.col("path")).alias("ano"),
            "line_no",
            *columns,
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano", "batch_id")
            .parquet(table_path)
        )
        bad = raw.unreadable_files(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            unreadable_path
        )

    query = (
        files.select("path", "content")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


DEDUP_KEY = ("NU_INSCRICAO", "ano", "source_file")


def dedup_deliveries(exam_stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Stage exam rows once per (NU_INSCRICAO, ano, source_file), however late a repeat arrives.

    Each micro-batch keeps the keys that no earlier batch has staged, looked
    up in the staged years it touches.  Nothing expires, so files may arrive
    in any order.  Rows are partitioned by year and batch; a batch retried
    after a failure replaces its own partitions.
    """
    spark = exam_stream.sparkSession
    key = list(DEDUP_KEY)

    def stage(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(key)
        if path_exists(spark, sink_path):
            years = [row.ano for row in batch.select("ano").distinct().collect()]
            staged = spark.read.parquet(sink_path).where(F.col("ano").isin(years) & (F.col("batch_id") != batch_id))
            fresh = fresh.join(staged.select(*key), key, "left_anti")
        (
            fresh.select(*batch.columns, F.lit(batch_id).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano", "batch_id")
            .parquet(sink_path)
        )

    query = (
        exam_stream.writeStream.foreachBatch(stage)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def refresh_school_counts(
    exam_stream: DataFrame,
    census: DataFrame,
    state_path: str,
    target_path: str,
    checkpoint: str,
) -> None:
    """Keep per school-year candidate counts and maths means current as deliveries stream in.

    Each micro-batch is merged into a candidate state table (latest
    delivery per candidate-year, see `boletim.operators.merge`), and the
    school-years of the years it touches are recomputed and overwritten in
    the target, partition by partition.  Corrections replace the earlier
    delivery; exact repeats count once.

    State is written as a new version of each touched year, so a crash never
    leaves it half replaced.  Every touched year also gets one target row
    without a school and with no candidates, so that a year in which no
    candidate counts any more is replaced too; `counted_schools` leaves it out.
    """
    spark = census.sparkSession
    schools = current_schools(census).select("co_escola", "ano", "codigo_municipio")
    columns = exam_stream.columns

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _upsert_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _upsert_batch(batch: DataFrame, batch_id: int) -> None:
        years = [r.ano for r in batch.select("ano").distinct().collect()]
        if not years:
            return
        previous = None
        if path_exists(spark, state_path):
            versions = spark.read.parquet(state_path).where(F.col("ano").isin(years) & (F.col("version") < batch_id))
            latest = versions.groupBy("ano").agg(F.max("version").alias("version"))
            previous = versions.join(latest, ["ano", "version"]).drop("version")
        state = merge.merge_exam_corrections(previous, batch).checkpoint()
        (
            state.withColumn("version", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano", "version")
            .parquet(state_path)
        )
        current = merge.exam_current(state, columns)
        counted = current.select(
            F.col("CO_ESCOLA").alias("co_escola"),
            "ano",
            exam_municipality(current).alias("codigo_municipio"),
            clean_score("NU_NOTA_MT").alias("nota_mt"),
        ).join(schools.where(F.col("ano").isin(years)), ["co_escola", "ano", "codigo_municipio"])
        counts = counted.groupBy("co_escola", "ano").agg(
            F.count(F.lit(1)).alias("candidates"), F.avg("nota_mt").alias("avg_mt")
        )
        touched = batch.select("ano").distinct().select(
            F.lit(None).cast("string").alias("co_escola"), "ano", F.lit(0).cast("long").alias("candidates"), F.lit(None).cast("double").alias("avg_mt")
        )
        counts = counts.unionByName(touched)
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano").parquet(target_path)

    query = (
        exam_stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def counted_schools(target: DataFrame) -> DataFrame:
    """The school-years of a target table kept by `refresh_school_counts`."""
    return target.where(F.col("candidates") > 0).select("co_escola", "ano", "candidates", "avg_mt")
