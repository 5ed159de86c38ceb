"""The command-line runner finds every job and runs one."""

from boletim.__main__ import jobs, main


def test_runner_lists_jobs_and_only_jobs():
    found = jobs()
    for name in ("school_mart_load", "kpi_cards", "verify_checksums", "access_audit_stream", "orchestrated_refresh"):
        assert name in found
    assert "busiest_school" not in found and "latest_year" not in found
    assert len(found) >= 60


def test_runner_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "kpi")
    assert main(["kpi_socio", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
