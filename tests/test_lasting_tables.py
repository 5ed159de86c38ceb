"""Second loads add to the same tables, reruns change nothing, and the command line loads CSV deliveries."""

from pyspark.sql import functions as F

from boletim.__main__ import main
from boletim.operators import quality
from boletim.plans import dashboard, publish
from boletim.sources import tables


def split_tables(exam, census, folder):
    """Two deliveries of the tables: what came before 2022, and the rest."""
    for name, table, moment in (("exam_results", exam, "ingested_at"), ("school_census", census, "updated_at")):
        table.where(F.col(moment) < "2022-01-01").write.parquet(f"{folder}/first/{name}.parquet")
        table.where(F.col(moment) >= "2022-01-01").write.parquet(f"{folder}/second/{name}.parquet")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_merges_add_to_their_target(spark, sf001, tmp_path):
    split_tables(tables.exam(spark, sf001), tables.census(spark, sf001), tmp_path)
    for job in (publish.census_release_merge, publish.exam_correction_merge):
        target = str(tmp_path / job.__name__)
        first = rows(job(spark, str(tmp_path / "first"), target))
        both = rows(job(spark, str(tmp_path / "second"), target))
        assert first != both == rows(job(spark, str(tmp_path / "second"), target)) == rows(job(spark, sf001))


def test_a_smaller_redelivery_replaces_the_recorded_figures(spark, sf001, tmp_path):
    exam, history = tables.exam(spark, sf001), str(tmp_path / "history")
    name = exam.agg(F.min("source_file")).first()[0]
    exam.where((F.col("source_file") == name) & (F.col("NU_INSCRICAO") % 2 == 0)).write.parquet(str(tmp_path / "less" / "exam_results.parquet"))
    full = {r.source_file: r.rows_loaded for r in publish.lineage_history(spark, sf001, history).collect()}
    less = {r.source_file: r.rows_loaded for r in publish.lineage_history(spark, str(tmp_path / "less"), history).collect()}
    assert 0 < less[name] < full[name] and {k: v for k, v in less.items() if k != name} == {k: v for k, v in full.items() if k != name}
    assert rows(publish.lineage_history(spark, sf001, history)) == rows(publish.lineage_history(spark, sf001))


def test_accesses_join_the_audited_log(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    tables.access_log(spark, sf001).write.parquet(log)
    before = quality.access_audit(spark.read.parquet(log)).agg(F.sum("accesses")).first()[0]
    for ano in (2021, 2022):
        publish.scoped_aggregates(spark, sf001, ano=ano, access_log=log).collect()
    assert quality.access_audit(spark.read.parquet(log)).agg(F.sum("accesses")).first()[0] == before + 2


def test_endpoints_take_their_parameters(spark, sf001):
    exam, census = tables.exam(spark, sf001), tables.census(spark, sf001)
    path = publish.publish_profile(spark, exam, census)
    profile = publish.read_profile(spark, path).where("avg_mt is not null").orderBy("ano", "co_escola").first()
    found = dashboard.school_aggregates(spark, sf001, profile.ano, profile.codigo_municipio, profile.rede, path).collect()
    assert profile.co_escola in {r.co_escola for r in found}
    series = dashboard.school_time_series(spark, sf001, profile.co_escola, profile.ano).collect()
    assert [r.avg_mt for r in series if r.ano == profile.ano] == [profile.avg_mt]


def test_command_line_loads_csv_deliveries(spark, sf001, tmp_path, capsys):
    year = {"exam": tables.exam(spark, sf001).where("ano = 2022"), "census": tables.census(spark, sf001).where("ano = 2022")}
    for name, table in year.items():
        table.drop("ano").write.option("header", True).option("sep", ";").csv(str(tmp_path / name))
    out = str(tmp_path / "mart")
    assert main(["load-csv", str(tmp_path / "exam"), str(tmp_path / "census"), out, "--ano", "2022", "--sep", ";"]) == 0
    said = capsys.readouterr().out
    assert f"read {year['exam'].count()} exam rows and {year['census'].count()} census rows" in said
    assert spark.read.parquet(out).count() == year["census"].count()
