"""Merges give one answer for any batching; streaming jobs resume without loss or repeats."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boletim.operators import merge
from boletim.sources import tables
from boletim.sources.storage import run_folder
from boletim.streaming import access, exams
from boletim.streaming.sources import table_stream


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_census_merge_is_order_and_batch_independent(spark, sf01):
    census = tables.census(spark, sf01)
    whole = merge.census_dimension(merge.merge_census_releases(None, census), census.columns)
    early = census.where(F.col("updated_at") < "2021-01-01")
    late = census.where(F.col("updated_at") >= "2021-01-01")
    forward = merge.merge_census_releases(merge.merge_census_releases(None, early), late)
    backward = merge.merge_census_releases(merge.merge_census_releases(None, late), early)
    rerun = merge.merge_census_releases(forward, late)
    for state in (forward, backward, rerun):
        assert same(merge.census_dimension(state, census.columns), whole)


def test_exam_merge_is_order_and_batch_independent(spark, sf01):
    exam = tables.exam(spark, sf01)
    whole = merge.exam_current(merge.merge_exam_corrections(None, exam), exam.columns)
    fixes = exam.where(F.col("source_file").endswith("_retificacao.csv"))
    main = exam.where(~F.col("source_file").endswith("_retificacao.csv"))
    backward = merge.merge_exam_corrections(merge.merge_exam_corrections(None, fixes), main)
    rerun = merge.merge_exam_corrections(backward, fixes)
    assert same(merge.exam_current(backward, exam.columns), whole)
    assert same(merge.exam_current(rerun, exam.columns), whole)
    assert whole.where(F.col("delivery_count") > 1).count() > 0


@pytest.fixture()
def split_source(spark, sf01):
    """The exam table split into two files by load time, landing one after the other."""
    folder = run_folder(spark, "test_stream_source").removeprefix("file:")
    table = pq.read_table(os.path.join(sf01, "exam_results.parquet"))
    frame = table.to_pandas()
    cut = frame["ingested_at"].quantile(0.5)
    first, second = frame[frame["ingested_at"] <= cut], frame[frame["ingested_at"] > cut]
    return folder, table.schema, first, second


def write_part(folder, schema, frame, name):
    """One more file of the table, which is a folder of files."""
    import pyarrow as pa

    table = os.path.join(folder, "exam_results.parquet")
    os.makedirs(table, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), os.path.join(table, name))


@pytest.mark.parametrize("newest_first", [False, True])
def test_dedup_stream_resumes_without_loss_or_repeats(spark, sf01, split_source, newest_first):
    folder, schema, *parts = split_source
    first, second = reversed(parts) if newest_first else parts
    write_part(folder, schema, first, "part-1.parquet")
    out = run_folder(spark, "test_dedup")
    exams.dedup_deliveries(table_stream(spark, folder, "exam_results"), f"{out}/staged", f"{out}/cp")
    write_part(folder, schema, second, "part-2.parquet")
    exams.dedup_deliveries(table_stream(spark, folder, "exam_results"), f"{out}/staged", f"{out}/cp")
    exams.dedup_deliveries(table_stream(spark, folder, "exam_results"), f"{out}/staged", f"{out}/cp")
    staged = spark.read.parquet(f"{out}/staged").select(*tables.exam(spark, sf01).columns)
    assert same(staged, tables.exam(spark, sf01).distinct())


def test_live_counts_after_restart_equal_one_pass(spark, sf01, split_source):
    folder, schema, first, second = split_source
    write_part(folder, schema, first, "part-1.parquet")
    census = tables.census(spark, sf01)
    out = run_folder(spark, "test_refresh")
    args = (census, f"{out}/state", f"{out}/target", f"{out}/cp")
    exams.refresh_school_counts(table_stream(spark, folder, "exam_results"), *args)
    write_part(folder, schema, second, "part-2.parquet")
    exams.refresh_school_counts(table_stream(spark, folder, "exam_results"), *args)
    got = spark.read.parquet(f"{out}/target").select("co_escola", "ano", "candidates", "avg_mt")
    one = run_folder(spark, "test_refresh_once")
    exams.refresh_school_counts(
        table_stream(spark, sf01, "exam_results"), census, f"{one}/state", f"{one}/target", f"{one}/cp"
    )
    expected = spark.read.parquet(f"{one}/target").select("co_escola", "ano", "candidates", "avg_mt")
    rounded = [F.round("avg_mt", 6).alias("avg_mt")]
    assert same(got.select("co_escola", "ano", "candidates", *rounded), expected.select("co_escola", "ano", "candidates", *rounded))


def test_access_counts_drop_late_events_and_count_copies_once(spark):
    folder = run_folder(spark, "test_access").removeprefix("file:")
    import pandas as pd

    t = dt.datetime(2023, 5, 1, 10, 15)
    # Made-up access events: an on-time event delivered twice, a late one, one in the next hour.
    rows = pd.DataFrame(
        [
            (1, 7, "r", "map", "q", t, t + dt.timedelta(minutes=1)),
            (1, 7, "r", "map", "q", t, t + dt.timedelta(minutes=9)),
            (2, 8, "r", "map", "q", t, t + dt.timedelta(hours=3)),
            (3, 8, "r", "map", "q", t + dt.timedelta(hours=1), t + dt.timedelta(hours=1, minutes=5)),
            (4, 8, "r", "map", "q", t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=30)),
        ],
        columns=["log_id", "user_id", "user_role", "report", "query_string", "accessed_at", "received_at"],
    )
    import pyarrow as pa

    pq.write_table(
        pa.Table.from_pandas(rows, preserve_index=False),
        os.path.join(folder, "report_access_log.parquet"),
        coerce_timestamps="us",
    )
    out = run_folder(spark, "test_access_out")
    access.maintain_access_counts(
        table_stream(spark, folder, "report_access_log"), f"{out}/events", f"{out}/late", f"{out}/counts", f"{out}/cp"
    )
    counts = sorted((r.window_start.hour, r.accesses, r.users) for r in spark.read.parquet(f"{out}/counts").collect())
    assert counts == [(10, 2, 2), (11, 1, 1)]
    assert [r.log_id for r in spark.read.parquet(f"{out}/late").collect()] == [2]


def test_a_correction_can_empty_a_year(spark):
    # Made-up deliveries: a year's only counting candidate moves to a school that the census does not know.
    columns = "NU_INSCRICAO string, ano int, CO_ESCOLA string, CO_MUNICIPIO_PROVA string, NU_NOTA_MT string, source_file string, ingested_at timestamp_ntz"
    folder, out = run_folder(spark, "test_emptied"), run_folder(spark, "test_emptied_out")
    census = spark.createDataFrame(
        [("A", 2022, "1", None)], "CO_ENTIDADE string, ano int, CO_MUNICIPIO string, updated_at timestamp_ntz"
    )
    for name in ("NO_ENTIDADE", "NO_MUNICIPIO", "DIRETORIA", "TP_DEPENDENCIA", "LABORATORIO_CIENCIAS", "BIBLIOTECA", "INTERNET"):
        census = census.withColumn(name, F.lit("1"))
    counts = []
    for day, school in ((1, "A"), (2, "unknown")):
        row = ("7", 2022, school, "1", "500", f"{day}.csv", dt.datetime(2023, 1, day))
        spark.createDataFrame([row], columns).write.mode("append").parquet(f"{folder}/exam_results.parquet")
        stream = table_stream(spark, folder, "exam_results")
        exams.refresh_school_counts(stream, census, f"{out}/state", f"{out}/target", f"{out}/cp")
        counts.append([tuple(r) for r in exams.counted_schools(spark.read.parquet(f"{out}/target")).collect()])
    assert counts == [[("A", 2022, 1, 500.0)], []]


def test_long_lateness_counts_every_event(spark):
    folder, out = run_folder(spark, "test_lateness"), run_folder(spark, "test_lateness_out")
    t = dt.datetime(2023, 1, 31, 10)
    # Made-up events: one received after 80 days, and its copy after 200.
    rows = [(1, 7, "map", t, t + dt.timedelta(days=1)), (2, 8, "map", t, t + dt.timedelta(days=80))]
    columns = "log_id long, user_id long, report string, accessed_at timestamp_ntz, received_at timestamp_ntz"
    for part in (rows, [(2, 8, "map", t, t + dt.timedelta(days=200))]):
        spark.createDataFrame(part, columns).write.mode("append").parquet(f"{folder}/report_access_log.parquet")
        stream = table_stream(spark, folder, "report_access_log")
        access.maintain_access_counts(stream, f"{out}/e", f"{out}/l", f"{out}/c", f"{out}/cp", lateness_seconds=90 * 86400)
    assert [(r.accesses, r.users) for r in spark.read.parquet(f"{out}/c").collect()] == [(2, 2)]
