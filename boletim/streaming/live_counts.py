"""Live school counts from the candidates that Spark keeps as streaming state.

The state holds each candidate's latest delivery in a year.  A newer delivery
takes the candidate out of the school it was counted in and adds it to its new
one, so a batch writes a row for each school that it changes and for no other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boletim.functions import clean_score, exam_municipality
from boletim.functions.shipping import ship_with_tasks
from boletim.operators.marts import SCHOOL_KEY, current_schools
from boletim.streaming.sources import run_available

ship_with_tasks(__name__)

# A group of candidates of one year; each array holds one value of every candidate's latest delivery.
STATE = "number array<string>, moment array<long>, source_file array<string>, co_escola array<string>, codigo_municipio array<string>, nota array<double>"
DELIVERY = ("number", "moment", "source_file", "co_escola", "codigo_municipio", "nota")
CHANGE = "co_escola string, ano int, codigo_municipio string, candidates long, scores long, total double"

# Candidates of a year are dealt over so many groups, since a call for each single one costs far more than its work.
GROUPS = 4096


def follow_group(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest delivery of each candidate in a group; yield what they take from schools and add to others."""
    latest = {number: row for number, *row in zip(*state.get, strict=True)} if state.exists else {}
    before = {}
    for rows in deliveries:
        # plain lists cost far less than data frame operations on a few rows
        for number, *row in zip(*(rows[name].tolist() for name in DELIVERY), strict=True):
            known = latest.get(number)
            if known is None or row[:2] > known[:2]:
                before.setdefault(number, known)
                latest[number] = row
    if not before:
        return
    state.update(tuple(map(list, zip(*((number, *row) for number, row in latest.items()), strict=True))))
    changes = defaultdict(lambda: [0, 0, 0.0])
    for number, known in before.items():
        for sign, row in ((-1, known), (1, latest[number])):
            if row is None or row[2] is None or row[3] is None:
                continue
            change, score = changes[row[2], row[3]], row[4]
            change[0] += sign
            if score is not None and score == score:  # only NaN differs from itself
                change[1] += sign
                change[2] += sign * score
    if changes:
        found = [(school, key[0], place, *change) for (school, place), change in changes.items()]
        yield pd.DataFrame(found, columns=["co_escola", "ano", "codigo_municipio", "candidates", "scores", "total"])


def follow_candidates(exam_stream: DataFrame, changes_path: str, checkpoint: str) -> None:
    """Write the changes of school counts by all deliveries available now, one partition for each micro-batch.

    The latest delivery of a candidate and year counts, whatever order the
    files arrive in; equal moments go by the file name.  State never expires.
    A batch that is run again after a failure replaces its own partition.
    """
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingested_at").cast("timestamp_ntz"))
    deliveries = exam_stream.select(
        "ano",
        F.pmod(F.xxhash64("NU_INSCRICAO"), F.lit(GROUPS)).alias("part"),
        F.col("NU_INSCRICAO").alias("number"),
        # a delivery without a moment or file is older than any other
        F.coalesce(moment, F.lit(-(2**63))).alias("moment"),
        F.coalesce("source_file", F.lit("")).alias("source_file"),
        F.col("CO_ESCOLA").alias("co_escola"),
        exam_municipality(exam_stream).alias("codigo_municipio"),
        clean_score("NU_NOTA_MT").alias("nota"),
    )
    changes = deliveries.groupBy("ano", "part").applyInPandasWithState(
        follow_group, CHANGE, STATE, "append", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy(*SCHOOL_KEY).agg(*[F.sum(c).alias(c) for c in ("candidates", "scores", "total")])
        changed = summed.where("candidates <> 0 or scores <> 0 or total <> 0").withColumn("batch_id", F.lit(batch_id).cast("long"))
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes_path)

    query = (
        changes.writeStream.foreachBatch(write)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def live_school_counts(changes: DataFrame, census: DataFrame) -> DataFrame:
    """Candidates and maths mean of each current census school and year, from all changes so far."""
    schools = current_schools(census).select(*SCHOOL_KEY)
    counts = changes.groupBy(*SCHOOL_KEY).agg(*[F.sum(c).alias(c) for c in ("candidates", "scores", "total")])
    return (
        counts.where(F.col("candidates") > 0)
        .join(schools, SCHOOL_KEY)
        .select("co_escola", "ano", "candidates", F.try_divide("total", "scores").alias("avg_mt"))
    )
