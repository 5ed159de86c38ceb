"""Secrets stay out of logs; exports keep empty text; the load history grows with each load only."""

import glob
import hashlib
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from boletim.__main__ import main
from boletim.operators import marts, privacy
from boletim.plans import publish
from boletim.sources import tables
from boletim.sources.csv_files import read_csv_back, write_csv

# A made-up salt.
SALT = "made-up-salt-for-the-test"

LOGGED_JOB = """
import sys
from pyspark.sql import SparkSession
from boletim.plans import publish
data, salt_file, logs, shared = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", logs)
    .config("spark.checkpoint.dir", shared)
    .getOrCreate()
)
publish.students_table_build(spark, data, salt_file).count()
sample = publish.anonymized_sample(spark, data, salt_file)
sample.explain("formatted")
print(sample.orderBy("ano", "sample_rank").first()["aluno_anon_id"])
spark.sql("SET -v").show(10000, truncate=False)
spark.sql("SET").show(10000, truncate=False)
"""


@pytest.fixture
def salt_file(tmp_path):
    path = tmp_path / "salt"
    path.write_text(SALT + "\n", encoding="utf-8")
    return str(path)


def test_salt_is_in_no_log_plan_or_setting(tmp_path, sf001, salt_file):
    logs, shared = tmp_path / "logs", tmp_path / "shared"
    logs.mkdir()
    shared.mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run(
        [sys.executable, "-c", LOGGED_JOB, sf001, salt_file, str(logs), str(shared)],
        capture_output=True,
        text=True,
        cwd=root,
        timeout=300,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    written = [p for p in glob.glob(f"{logs}/**", recursive=True) if os.path.isfile(p)]
    assert written and sum(map(os.path.getsize, written)) > 10_000
    for path in written:
        with open(path, "rb") as file:
            assert SALT.encode() not in file.read()
    assert SALT not in run.stdout and SALT not in run.stderr


def test_salt_file_gives_the_same_digests_as_its_text(spark, salt_file):
    rows = spark.createDataFrame([("001",), (None,)], "NU_INSCRICAO string")
    found = privacy.pseudonymize_id(rows, privacy.read_secret(spark, salt_file)).collect()
    assert [r["aluno_anon_id"] for r in found] == [hashlib.sha256(f"{SALT}001".encode()).hexdigest(), None]


@pytest.mark.parametrize("text", ["", "one\ntwo\n"])
def test_a_file_without_exactly_one_line_is_no_salt(spark, tmp_path, text):
    path = tmp_path / "bad"
    path.write_text(text)
    rows = spark.createDataFrame([("001",)], "NU_INSCRICAO string")
    with pytest.raises(Exception, match="secret file is empty|SCALAR_SUBQUERY"):
        privacy.pseudonymize_id(rows, privacy.read_secret(spark, str(path))).collect()


def test_export_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = [(1, "", 0.1), (2, None, None), (3, 'São "X", y\nz', 1 / 3), (4, '""', 1e-7), (None, " a ", -0.0)]
    table = spark.createDataFrame(rows, "n int, t string, d double")
    write_csv(table, str(tmp_path / "out"))
    assert sorted(map(repr, read_csv_back(spark, str(tmp_path / "out"), table.schema).collect())) == sorted(map(repr, table.collect()))


def test_history_grows_with_new_files_only(spark, sf001, tmp_path):
    exam = tables.exam(spark, sf001)
    first_year = exam.agg(F.min("ano")).first()[0]
    exam.where(F.col("ano") == first_year).write.parquet(str(tmp_path / "first" / "exam_results.parquet"))
    history = str(tmp_path / "history")
    publish.lineage_history(spark, str(tmp_path / "first"), history).collect()
    before = spark.read.parquet(history).count()
    full = {tuple(r) for r in publish.lineage_history(spark, sf001, history).collect()}
    after = spark.read.parquet(history).count()
    again = {tuple(r) for r in publish.lineage_history(spark, sf001, history).collect()}
    assert 0 < before < after == spark.read.parquet(history).count()
    assert full == again == {tuple(r) for r in publish.lineage_history(spark, sf001).collect()}


def test_socio_index_takes_the_bounds_of_its_questions(spark, sf001):
    exam, census = tables.exam(spark, sf001), tables.census(spark, sf001)
    wide = marts.socio_index(exam, census, {"SOCIO_RENDA": (0, 32)}).agg(F.max("socio_index")).first()[0]
    assert 0 < wide <= 0.5


def test_runner_passes_years_and_rejects_what_a_job_does_not_take(spark, sf001, tmp_path, salt_file):
    out = str(tmp_path / "mart")
    assert main(["school_mart", sf001, "--years", "2021", "2022", "--output", out]) == 0
    assert {r.ano for r in spark.read.parquet(out).select("ano").distinct().collect()} == {2021, 2022}
    with pytest.raises(SystemExit):
        main(["kpi_socio", sf001, "--salt-file", salt_file])
