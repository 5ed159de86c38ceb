"""Large candidate tables are merged and written without sorting all their rows."""

from boletim.operators import merge
from boletim.plans import publish
from boletim.plans.refresh import refresh
from boletim.sources import tables
from boletim.sources.parquet_files import write_partitioned
from boletim.sources.storage import run_folder


def _last_plan(spark) -> str:
    """The physical plan of the last query that Spark ran."""
    return spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()


def test_unclustered_rows_are_written_unsorted(spark):
    path = run_folder(spark, "test_unsorted") + "/t"
    # made-up years, more of them than files may be open at once
    write_partitioned(spark.range(0, 1000, 1, 2).selectExpr("id", "cast(id % 40 as int) as ano"), path, ("ano",), cluster=False)
    plan = _last_plan(spark)
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert spark.read.parquet(path).where("ano = id % 40").count() == 1000


def test_candidates_are_written_unsorted_before_old_years_are_dropped(spark, sf001):
    kept = publish.apply_retention(spark, sf001)
    plan = _last_plan(spark)
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert kept.count() == tables.exam(spark, sf001).where("ano > 2018").count() > 0


def test_deliveries_are_shuffled_before_they_are_combined(spark, sf001, capsys):
    merge.merge_exam_corrections(None, tables.exam(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_refresh_keeps_corrected_rows_as_a_table(spark, sf001):
    step = next(r for r in refresh(spark, sf001).collect() if r.step == "apply_corrections")
    assert spark.read.parquet(step.path).count() == step.rows
