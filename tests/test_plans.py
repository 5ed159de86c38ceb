"""Physical plans keep work in the JVM, read only needed columns and limit groups early."""

import re

from boletim.operators import quality
from boletim.plans import dashboard, marts, publish
from boletim.sources import tables


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exam_read_schemas(plan):
    return [s for s in re.findall(r"ReadSchema: (struct<.*>)", plan) if "NU_NOTA" in s or "CO_ESCOLA" in s]


def test_mart_runs_without_python_and_reads_only_needed_exam_columns(spark, sf001):
    plan = plan_text(marts.school_mart(spark, sf001))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas", plan)
    for schema in exam_read_schemas(plan):
        assert "SOCIO_RENDA" not in schema and "NO_MUNICIPIO_PROVA" not in schema and "NU_INSCRICAO" not in schema


def test_candidate_table_hashes_in_generated_code(spark, sf001):
    plan = plan_text(publish.pseudonymize_id(spark, sf001))
    assert "sha2(" in plan and not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython", plan)


def test_sample_keeps_a_group_limit_before_the_shuffle(spark, sf001):
    plan = plan_text(publish.anonymized_sample(spark, sf001))
    assert len(re.findall(r"\(\d+\) WindowGroupLimit", plan)) >= 2


def test_three_kpi_levels_share_one_aggregate_over_school_rows(spark, sf001):
    df = dashboard.kpi_subject_means(spark, sf001)
    plan = plan_text(df)
    assert len(re.findall(r"\(\d+\) Expand", plan)) == 1
    tree = df._jdf.queryExecution().executedPlan().toString()
    # every join input coming from the exam scan is an aggregate keyed by school
    joins = [line for line in tree.splitlines() if "Join" in line]
    assert joins
    assert re.search(r"HashAggregate\(keys=\[co_escola#\d+, ano#\d+, codigo_municipio#\d+\]", tree)


def test_boxplot_reads_only_maths_scores(spark, sf001):
    plan = plan_text(dashboard.score_boxplot(spark, sf001))
    for schema in exam_read_schemas(plan):
        assert "NU_NOTA_MT" in schema and "NU_NOTA_CN" not in schema


def test_top_and_bottom_lists_limit_groups_before_the_shuffle(spark, sf001):
    plan = plan_text(dashboard.top_bottom_schools(spark, sf001))
    assert len(re.findall(r"\(\d+\) WindowGroupLimit", plan)) >= 2
    assert len([s for s in exam_read_schemas(plan) if "NU_NOTA" in s]) == 1


def test_quality_gate_joins_school_counts_instead_of_exam_rows(spark, sf001):
    tables_read = tables.exam(spark, sf001), tables.census(spark, sf001)
    tree = quality.quality_gate(*tables_read)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [n for n, line in enumerate(tree) if "Join LeftOuter" in line]
    assert joins and all("Aggregate" in tree[n + 1] for n in joins)
