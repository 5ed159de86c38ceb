"""The quality gate blocks the load; incremental ingestion stages each landed file once."""

import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boletim.operators import marts, merge
from boletim.plans.publish import gated_load
from boletim.sources import tables
from boletim.sources.storage import run_folder
from boletim.streaming import exams
from boletim.streaming.sources import path_exists, table_stream


def test_gate_fails_on_repeated_keys_and_writes_no_mart(spark, sf001):
    folder = run_folder(spark, "test_gate_fail")
    report = gated_load(tables.exam(spark, sf001), tables.census(spark, sf001), folder)
    failed = {r.check for r in report.where(~F.col("passed")).collect()}
    assert "duplicate_keys:exam_results" in failed
    assert not path_exists(spark, f"{folder}/mart")
    assert path_exists(spark, f"{folder}/quality_report")


def test_gate_passes_on_merged_inputs_and_writes_the_mart(spark, sf001):
    exam, census = tables.exam(spark, sf001), tables.census(spark, sf001)
    current = merge.exam_current(merge.merge_exam_corrections(None, exam), exam.columns).drop("delivery_count")
    folder = run_folder(spark, "test_gate_pass")
    report = gated_load(current, marts.latest_release(census), folder)
    assert report.where(~F.col("passed")).count() == 0
    assert spark.read.parquet(f"{folder}/mart").count() == census.select("CO_ENTIDADE", "ano").distinct().count()


def landed_parquet(folder, name, files):
    table = pa.table(
        {
            "path": [p for p, _ in files],
            "modification_time": pa.array([0] * len(files), pa.timestamp("us")),
            "length": [len(c) for _, c in files],
            "content": [c for _, c in files],
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def test_incremental_ingest_resumes_and_stages_each_file_once(spark):
    source = run_folder(spark, "test_ingest_source").removeprefix("file:")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        # Made-up rows of a delivery archive.
        z.writestr("DADOS/x.csv", "NU_INSCRICAO;CO_ESCOLA;NU_NOTA_MT\n1;A;500\n2;B;\n")
    first = [("landing/exam/2020/a.zip", buf.getvalue()), ("landing/exam/2020/bad.zip", b"PK broken")]
    second = [("landing/exam/2021/b.csv", b"NU_INSCRICAO,NU_NOTA_MT\n3,600\n\n4,610\n")]
    os.makedirs(os.path.join(source, "landed_files.parquet"))
    landed_parquet(source, "landed_files.parquet/1.parquet", first)
    out = run_folder(spark, "test_ingest")
    args = (f"{out}/staged", f"{out}/bad", f"{out}/cp")
    exams.ingest_landed_files(table_stream(spark, source, "landed_files"), *args)
    exams.ingest_landed_files(table_stream(spark, source, "landed_files"), *args)
    landed_parquet(source, "landed_files.parquet/2.parquet", second)
    exams.ingest_landed_files(table_stream(spark, source, "landed_files"), *args)
    staged = sorted(
        (r.source_path, r.ano, r.line_no, r.NU_INSCRICAO, r.NU_NOTA_MT)
        for r in spark.read.parquet(f"{out}/staged").collect()
    )
    assert staged == [
        ("landing/exam/2020/a.zip", 2020, 1, "1", "500"),
        ("landing/exam/2020/a.zip", 2020, 2, "2", None),
        ("landing/exam/2021/b.csv", 2021, 1, "3", "600"),
        ("landing/exam/2021/b.csv", 2021, 2, "4", "610"),
    ]
    assert [r.path for r in spark.read.parquet(f"{out}/bad").collect()] == ["landing/exam/2020/bad.zip"]


def test_refresh_runs_every_step_and_writes_the_mart(spark, sf001):
    from boletim.plans.refresh import refresh

    steps = {r.step: r for r in refresh(spark, sf001).collect()}
    assert steps["quality_gate"].status == "passed"
    for step in ("stage_landed_files", "apply_corrections", "school_mart", "students", "profile", "report_sample"):
        assert step in steps and steps[step].rows > 0
    students = spark.read.parquet(steps["students"].path)
    assert "NU_INSCRICAO" not in students.columns
    assert steps["school_mart"].rows == tables.census(spark, sf001).select("CO_ENTIDADE", "ano").distinct().count()


def test_raw_files_stream_from_a_landing_folder(spark):
    from boletim.streaming.sources import binary_file_stream

    landing = run_folder(spark, "test_landing_folder").removeprefix("file:")
    year = os.path.join(landing, "exam", "2022")
    os.makedirs(year)
    # Made-up delivery rows.
    with open(os.path.join(year, "part1.csv"), "w", encoding="utf-8") as f:
        f.write("NU_INSCRICAO,CO_ESCOLA,NU_NOTA_MT\n9,X,700\n")
    out = run_folder(spark, "test_landing_out")
    args = (f"{out}/staged", f"{out}/bad", f"{out}/cp")
    exams.ingest_landed_files(binary_file_stream(spark, landing, "*.csv"), *args)
    with open(os.path.join(year, "part2.csv"), "w", encoding="utf-8") as f:
        f.write("NU_INSCRICAO,CO_ESCOLA,NU_NOTA_MT\n10,Y,650\n")
    exams.ingest_landed_files(binary_file_stream(spark, landing, "*.csv"), *args)
    staged = sorted((r.ano, r.NU_INSCRICAO, r.NU_NOTA_MT) for r in spark.read.parquet(f"{out}/staged").collect())
    assert staged == [(2022, "10", "650"), (2022, "9", "700")]
