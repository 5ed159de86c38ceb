"""Answers from published tables equal those from the raw rows: search lists, sums by age, quantile sketches."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boletim.functions import fold_python, fold_text
from boletim.operators import explore, marts, search, stats
from boletim.plans import dashboard
from boletim.plans.sql import reference_sql
from boletim.sources import tables
from boletim.sources.storage import run_folder
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["indexed_search", "published_age_filter"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_tables_give_the_same_answer(spark, data_root, name, scale):
    same_as = {"indexed_search": "search_entities", "published_age_filter": "dashboard_filter"}
    folder = os.path.join(data_root, scale)
    assert_same_rows(getattr(dashboard, name)(spark, folder), reference_sql(same_as[name]), folder)


@pytest.fixture(scope="module")
def entities(spark, sf001):
    """Names of the small tables and made-up ones: short, empty, missing, equal, with other scripts."""
    odd = ["", None, "É", "ab", "AB", "aba aba", "  a   b ", "한국 학교", "𝒳 Escola", "12345678", "ação"]
    made = spark.createDataFrame([("escola", str(12345670 + i), name) for i, name in enumerate(odd)], "entity_type string, code string, name string")
    known = explore.searchable_entities(tables.census(spark, sf001), tables.municipalities(spark, sf001))
    return known.unionByName(made.withColumn("folded", fold_text("name"))).checkpoint()


def test_index_finds_what_the_scan_finds(spark, entities):
    path = run_folder(spark, "test_index")
    search.write_search_index(entities, path)
    names = [r.name for r in entities.where("length(name) > 4").orderBy("code").limit(3).collect()]
    asked = ["", "a", "ab", "ABA", "escola", "ação", "12345678", "1234567", "zzzz", "한", "학교", "𝒳", " b", *[name[1:9] for name in names]]
    for text in asked:
        expected = sorted(map(tuple, explore.first_matches(entities, text, 7).collect()), key=str)
        assert sorted(map(tuple, search.indexed_search(spark, path, text, 7).collect()), key=str) == expected, text


def test_index_reads_one_folder_of_lists(spark, entities, capsys):
    path = run_folder(spark, "test_index_plan")
    search.write_search_index(entities, path)
    search.indexed_search(spark, path, "esc").explain("formatted")
    plan = capsys.readouterr().out
    partitions, rows = (plan.split(f"{kind}Filters: [", 1)[1].split("\n")[0] for kind in ("Partition", "Pushed"))
    assert "initial" in partitions and "gram" in rows


def test_fold_reaches_all_of_unicode(spark):
    # Made-up names: letters that decompose into several, letters and marks beyond the first plane.
    names = ["한글 각", "ோ", "x𝅗𝅥y", "𑂚 𑂜", "Ἀθῆναι", "𐐀B", "Ǻ", "가나다 😀 é"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(fold_text("name")).collect()]
    assert got == [fold_python(n) for n in names]


def test_random_filters_agree_without_exam_rows(spark, sf01):
    exam, census = tables.exam(spark, sf01), tables.census(spark, sf01)
    schools, rows = marts.current_schools(census), marts.exam_rows(exam).checkpoint()
    sums = marts.age_sums(rows).checkpoint()
    draw = random.Random(9)
    for _ in range(6):
        low = draw.randint(14, 30)
        chosen = {
            "age_range": draw.choice([None, (low, low + draw.randint(0, 9))]),
            "socio_range": draw.choice([None, (0.3, 0.6)]),
            "anos": draw.choice([None, [2019, 2022]]),
            "redes": draw.choice([None, ["estadual"]]),
        }
        direct = {(r.co_escola, r.ano): r for r in explore.dashboard_filter(schools, rows, **chosen).collect()}
        summed = {(r.co_escola, r.ano): r for r in explore.dashboard_filter(schools, sums, measure=marts.measures_of_ages, **chosen).collect()}
        assert set(direct) == set(summed)
        for key, expected in direct.items():
            assert [pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in expected] == list(summed[key])


def test_sketched_quartiles_of_any_selection(spark, sf01):
    exam, census = tables.exam(spark, sf01), tables.census(spark, sf01)
    groups = defaultdict(list)
    for r in marts.counting_rows(exam, census, ("diretoria", "rede")).where("nota_mt is not null").collect():
        groups[r.ano].append(r.nota_mt)
        groups[r.diretoria, r.rede].append(r.nota_mt)
    # small sketches, so that some scores are dropped
    sketches = stats.score_sketches(exam, census, size=256).checkpoint()
    got = {r.ano: r for r in stats.sketched_quartiles(sketches, ["ano"]).collect()}
    got |= {(r.diretoria, r.rede): r for r in stats.sketched_quartiles(sketches, ["diretoria", "rede"]).collect()}
    assert set(got) == set(groups)
    for key, scores in groups.items():
        assert got[key].n == len(scores)
        for name, rank in stats.QUARTILES.items():
            value = got[key][name]
            below, upto = sum(s < value for s in scores), sum(s <= value for s in scores)
            assert upto > below and below - 0.03 * len(scores) - 1 <= rank * len(scores) <= upto + 0.03 * len(scores) + 1


def test_constant_columns_have_no_slope_and_no_correlation(spark):
    """Many constants, spread over partitions so that variances are merged."""
    draw = random.Random(2)
    rows = []
    for year in range(200):
        constant, flag = draw.random(), draw.randint(0, 1)
        rows += [(f"{i}", year, constant, 400 + 10 * draw.random(), flag) for i in range(23)]
    columns = "co_escola string, ano int, socio_index double, avg_mt double, has_lab int"
    profile = spark.createDataFrame(rows, columns).repartition(11)
    assert stats.socio_regression(profile).where("slope is not null or r2 is not null").count() == 0
    for name in ("has_library", "has_internet", "infra_index"):
        profile = profile.withColumn(name, F.col("has_lab"))
    for name in ("cn", "ch", "lc", "redacao"):
        profile = profile.withColumn(f"avg_{name}", F.col("socio_index"))
    assert stats.infra_correlation(profile).where("r is not null").count() == 0
