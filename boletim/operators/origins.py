"""Where a table, file or report came from: the closure of recorded pipeline steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def data_origins(steps: DataFrame, folder: str) -> DataFrame:
    """Every entity made by a recorded step, with everything it came from.

    `steps` has one row for each input that a step read.  One row of the result
    per entity and origin: the fewest records between them, whether the origin
    is a source that no step made, the names of the steps that made it and the
    version of the latest one.

    Records are followed one step at a time.  Each round joins only the pairs
    that the last one found, and drops those already known, so loops of records
    end.  A round's pairs are written to `folder`, which must be new and shared
    by all executors: a lost executor costs no earlier round.
    """
    spark = steps.sparkSession
    records = steps.select(F.col("output").alias("origin"), F.col("input").alias("source")).distinct()
    found = records.select(F.col("origin").alias("entity"), "origin").distinct()
    distance = 0
    while True:
        found.write.parquet(f"{folder}/distance={distance}")
        last = spark.read.parquet(f"{folder}/distance={distance}")
        if last.isEmpty():
            break
        known = spark.read.parquet(*[f"{folder}/distance={d}" for d in range(distance + 1)])
        further = last.join(records, "origin").select("entity", F.col("source").alias("origin")).distinct()
        found = further.join(known, ["entity", "origin"], "left_anti")
        distance += 1

    pairs = spark.read.schema("entity string, origin string, distance int").parquet(folder)
    makers = steps.groupBy(F.col("output").alias("origin")).agg(
        F.sort_array(F.collect_set("step")).alias("steps"),
        F.max_by("version", F.struct("recorded_at", "record_id")).alias("version"),
    )
    return pairs.join(makers, "origin", "left").select(
        "entity",
        "origin",
        "distance",
        F.col("steps").isNull().alias("is_source"),
        F.coalesce("steps", F.array().cast("array<string>")).alias("steps"),
        "version",
    )
