"""Hourly report access counts maintained from the access log as a stream.

Redelivered copies of an event share its log_id; the event is
represented by its earliest-received copy, and counts only when that
copy arrived at most `lateness` after the access.  The log arrives in
`received_at` order, so a log_id's representative is in the first batch
that holds it.  Each micro-batch:

1. keeps, per log_id, its earliest-received copy in the batch, unless an
   earlier batch already represented that log_id, at any time before;
2. appends the representatives to the events table, on time or late
   (late ones are the dropped events, kept as a side table);
3. recomputes the hourly counts of the access months it touched from the
   on-time events and overwrites those months in the counts table.  Events
   are partitioned by access month, so only those months are read.

Counting distinct users per hour needs the events themselves, which a
streaming aggregate cannot keep exactly; the events table is that state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.streaming.sources import path_exists, run_available

COUNT_COLUMNS = ("report", "window_start", "accesses", "users")


def hourly_access_counts(events: DataFrame) -> DataFrame:
    """Distinct events and users per report and hour of access."""
    return events.groupBy("report", F.date_trunc("hour", "accessed_at").alias("window_start")).agg(
        F.count_distinct("log_id").alias("accesses"), F.count_distinct("user_id").alias("users")
    )


def _month(col: F.Column) -> F.Column:
    return F.date_format(col, "yyyy-MM")


def maintain_access_counts(
    log_stream: DataFrame,
    events_path: str,
    late_path: str,
    counts_path: str,
    checkpoint: str,
    lateness_seconds: int = 3600,
) -> None:
    """Run the access-count stream over the rows available now (see module docs)."""
    spark = log_stream.sparkSession
    on_time = F.col("received_at") <= F.col("accessed_at") + F.make_dt_interval(secs=F.lit(lateness_seconds))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(batch: DataFrame, batch_id: int) -> None:
        first = Window.partitionBy("log_id").orderBy("received_at", "accessed_at", "report")
        reps = batch.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")
        if path_exists(spark, events_path):
            seen = spark.read.parquet(events_path).where(F.col("batch_id") != batch_id).select("log_id")
            reps = reps.join(seen, "log_id", "left_anti")
        reps = reps.select(
            "*",
            on_time.alias("on_time"),
            _month(F.col("accessed_at")).alias("access_month"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        (
            reps.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("access_month", "batch_id")
            .parquet(events_path)
        )
        if not path_exists(spark, events_path):
            return
        events = spark.read.parquet(events_path)
        written = events.where(F.col("batch_id") == batch_id)
        written.where(~F.col("on_time")).drop("on_time").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(late_path)
        months = [row.access_month for row in written.where("on_time").select("access_month").distinct().collect()]
        if not months:
            return
        events = events.where(F.col("access_month").isin(months) & F.col("on_time"))
        counts = hourly_access_counts(events).withColumn("month", _month(F.col("window_start")))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
            counts_path
        )

    query = (
        log_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
