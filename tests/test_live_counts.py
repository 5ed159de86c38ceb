"""Live counts from streaming state equal the reference, survive restarts and write only changed schools."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from boletim.plans import streams
from boletim.plans.sql import reference_sql
from boletim.sources.storage import run_folder
from boletim.streaming import live_counts
from boletim.streaming.sources import table_stream
from tests.compare import assert_same_rows

COLUMNS = "NU_INSCRICAO string, ano int, CO_ESCOLA string, CO_MUNICIPIO_PROVA string, NU_NOTA_MT string, source_file string, ingested_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_counts_match_reference(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(streams.live_school_counts(spark, folder), reference_sql("streaming_mart_refresh"), folder)


def test_corrections_after_a_restart_touch_only_their_schools(spark):
    folder, out = run_folder(spark, "test_live"), run_folder(spark, "test_live_out")

    def day(n):
        return dt.datetime(2023, 3, n)

    # Made-up deliveries: ten candidates of five schools, then corrections, an older row and a repeat.
    first = [(f"{i}", 2022, f"S{i % 5}", "m", str(500 + i), "a.csv", day(2)) for i in range(10)]
    second = [
        ("0", 2022, "S1", "m", "700", "b.csv", day(3)),
        ("2", 2022, "S2", "m", "n/a", "b.csv", day(3)),
        ("3", 2022, "S9", "m", "900", "old.csv", day(1)),
        first[4],
        ("6", 2022, None, "m", "506", "b.csv", day(3)),
    ]
    written = []
    for rows in (first, second, second[:0]):
        if rows:
            spark.createDataFrame(rows, COLUMNS).repartition(3).write.mode("append").parquet(f"{folder}/exam_results.parquet")
        live_counts.follow_candidates(table_stream(spark, folder, "exam_results"), f"{out}/changes", f"{out}/checkpoint")
        changes = spark.read.parquet(f"{out}/changes")
        written.append({r.co_escola for r in changes.where(F.col("batch_id") == changes.agg(F.max("batch_id")).first()[0]).collect()})
    assert written[0] == {f"S{i}" for i in range(5)} and written[1] == {"S0", "S1", "S2"} and written[2] == written[1]
    totals = changes.groupBy("co_escola").agg(F.sum("candidates"), F.sum("scores"), F.round(F.sum("total"), 6)).collect()
    assert {r[0]: tuple(r[1:]) for r in totals} == {
        "S0": (1, 1, 505.0),
        "S1": (2, 2, 1201.0),
        "S2": (2, 1, 507.0),
        "S3": (2, 2, 1011.0),
        "S4": (2, 2, 1013.0),
    }


class _State:
    """Stands in for Spark's group state in a direct call."""

    def __init__(self):
        self.get, self.exists = None, False

    def update(self, value):
        self.get, self.exists = value, True


def test_one_call_follows_many_candidates():
    state = _State()

    def changes(*rows):
        frames = live_counts.follow_group((2022, 0), iter([pd.DataFrame(rows, columns=live_counts.DELIVERY)]), state)
        return sorted(tuple(row) for frame in frames for row in frame.itertuples(index=False))

    # Made-up deliveries: two candidates and one without a number; then an older row, a correction and a repeat.
    first = [("1", 5, "a", "S1", "m", 500.0), ("2", 5, "a", "S1", "m", float("nan")), (None, 5, "a", "S2", "m", 300.0)]
    assert changes(*first) == [("S1", 2022, "m", 2, 1, 500.0), ("S2", 2022, "m", 1, 1, 300.0)]
    assert changes(("1", 4, "z", "S9", "m", 1.0), ("2", 5, "b", "S2", "m", 700.0), first[0]) == [("S1", 2022, "m", -1, 0, 0.0), ("S2", 2022, "m", 1, 1, 700.0)]
    assert changes(*first) == []
