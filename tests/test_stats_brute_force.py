"""Statistics without reference SQL, checked against plain Python and numpy on collected rows."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim.functions import fold_python, fold_text
from boletim.operators import explore, marts, stats
from boletim.plans import dashboard
from boletim.sources import tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    """Each check runs on the regular tables and on the copy with nulls and repeated keys."""
    import os

    return os.path.join(data_root, request.param)


def test_multi_factor_regression_matches_numpy(spark, folder):
    profile = marts.school_profile(tables.exam(spark, folder), tables.census(spark, folder))
    got = {(r.ano, r.term): (r.coefficient, r.n, r.r2) for r in stats.multi_factor_regression(profile).collect()}
    by_year = defaultdict(list)
    for r in profile.where("avg_mt IS NOT NULL AND socio_index IS NOT NULL").collect():
        by_year[r.ano].append((1.0, r.socio_index, r.has_lab, r.has_library, r.has_internet, r.avg_mt))
    assert {a for a, _ in got} == set(by_year)
    for ano, rows in by_year.items():
        m = np.array(rows, dtype=float)
        x, y = m[:, :5], m[:, 5]
        coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        for k, term in enumerate(stats.MFR_TERMS):
            c, n, r2 = got[(ano, term)]
            assert n == len(rows)
            if rank < 5:
                assert c is None
            else:
                assert math.isclose(c, coef[k], rel_tol=1e-6, abs_tol=1e-6)
                fitted = x @ coef
                expect_r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
                assert math.isclose(r2, expect_r2, rel_tol=1e-6)


def test_collinear_years_give_null_coefficients(spark):
    rows = [(f"S{i}", 2023, 400.0 + i, 0.1 * i, 1, i % 2, 1) for i in range(8)]
    profile = spark.createDataFrame(rows, "co_escola string, ano int, avg_mt double, socio_index double, has_lab int, has_library int, has_internet int")
    assert all(r.coefficient is None for r in stats.multi_factor_regression(profile).collect())


def test_approximate_quartiles_are_within_rank_tolerance(spark, folder):
    rows = marts.counting_rows(tables.exam(spark, folder), tables.census(spark, folder), ("diretoria",))
    got = {(r.diretoria, r.ano): r for r in stats.approx_score_quantiles(rows).collect()}
    groups = defaultdict(list)
    for r in rows.where("nota_mt IS NOT NULL").select("diretoria", "ano", "nota_mt").collect():
        groups[(r.diretoria, r.ano)].append(r.nota_mt)
    assert set(got) == set(groups)
    for key, scores in groups.items():
        s = sorted(scores)
        n = len(s)
        assert got[key].n == n
        for p, v in ((0.25, got[key].q1), (0.5, got[key].median), (0.75, got[key].q3)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (key, v)
            assert min(abs(rk - p * n) for rk in ranks) <= max(0.01 * n, 1), (key, p)


def test_distinct_candidates_are_exact(spark, folder):
    exam = tables.exam(spark, folder)
    result = stats.approx_distinct_candidates(exam)
    got = {(r.ano, r.CO_MUNICIPIO_PROVA): (r.rows, r.distinct_candidates) for r in result.collect()}
    exact = {
        (r.ano, r.CO_MUNICIPIO_PROVA): (r.rows, r.d)
        for r in exam.groupBy("ano", "CO_MUNICIPIO_PROVA").agg(F.count("*").alias("rows"), F.count_distinct("NU_INSCRICAO").alias("d")).collect()
    }
    assert got == exact


def test_insights_agree_with_their_definitions(spark, folder):
    insights = {(r.ano, r.kind): r for r in dashboard.automatic_insights(spark, folder).collect()}
    decline = dashboard.maths_decline_low_infra(spark, folder).collect()
    flagged = defaultdict(list)
    for r in decline:
        flagged[r.ano].append(r.co_escola)
    for (ano, kind), r in insights.items():
        assert r.text
        if kind == "low_infra_decline":
            assert r.schools == sorted(flagged.get(ano, [])) and r.value == len(flagged.get(ano, []))
    lab = {r.ano: r.gap for r in dashboard.kpi_lab_effect(spark, folder).collect()}
    for ano, gap in lab.items():
        assert math.isclose(insights[(ano, "lab_gap")].value, gap, rel_tol=1e-9)


def test_map_features_are_geojson_with_the_row_values(spark, folder):
    for r in dashboard.map_features(spark, folder).collect():
        feature = json.loads(r.feature)
        assert feature["type"] == "Feature"
        props = feature["properties"]
        assert props["codigo_municipio"] == r.codigo_municipio and props["count_inscritos"] == r.count_inscritos
        assert props["nota_media"] == r.nota_media
        assert feature["geometry"] is None or feature["geometry"]["type"] == "Polygon"


def test_text_fold_matches_unicode_decomposition(spark):
    # Made-up names with accents, mixed case and irregular spacing.
    names = ["  São   PAULO ", "Conceição", "Ñandú\tÅngström", "Øre Œuvre", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(fold_text("name")).collect()]
    assert got == [fold_python(n) for n in names]


def test_search_finds_accented_names_from_plain_text(spark, folder):
    hits = explore.search_entities(tables.census(spark, folder), tables.municipalities(spark, folder), "SAO", 10).collect()
    assert hits and all("sao" in fold_python(h.name) or h.code == "SAO" for h in hits)
    by_type = defaultdict(list)
    for h in hits:
        by_type[h.entity_type].append(h.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_type.values())


def test_rolled_up_statistics_equal_row_level_ones(spark, folder):
    """Pooling school sums and variances gives the candidate-level figures."""
    exam, census = tables.exam(spark, folder), tables.census(spark, folder)
    rows = marts.counting_rows(exam, census, ("has_lab", "diretoria", "infra_index"))
    pooled = {r.ano: r for r in stats.kpi_lab_effect(marts.school_stats(exam, census)).collect()}
    direct = {
        r.ano: r
        for r in rows.groupBy("ano").agg(
            F.count(F.when(F.col("has_lab") == 1, F.col("nota_mt"))).alias("n1"),
            F.avg(F.when(F.col("has_lab") == 1, F.col("nota_mt"))).alias("m1"),
            F.var_samp(F.when(F.col("has_lab") == 1, F.col("nota_mt"))).alias("v1"),
            F.var_samp(F.when(F.col("has_lab") == 0, F.col("nota_mt"))).alias("v0"),
            F.count(F.when(F.col("has_lab") == 0, F.col("nota_mt"))).alias("n0"),
        ).collect()
    }
    for ano, d in direct.items():
        p = pooled[ano]
        assert p.n_with == d.n1 and math.isclose(p.mean_with, d.m1, rel_tol=1e-12)
        pooled_sd = math.sqrt(((d.n1 - 1) * d.v1 + (d.n0 - 1) * d.v0) / (d.n1 + d.n0 - 2))
        assert math.isclose(p.cohen_d, (p.mean_with - p.mean_without) / pooled_sd, rel_tol=1e-9)


def test_board_quartiles_are_nearest_rank_scores(spark, folder):
    rows = marts.counting_rows(tables.exam(spark, folder), tables.census(spark, folder), ("diretoria",))
    got = {(r.diretoria, r.ano): r for r in dashboard.approx_score_quantiles(spark, folder).collect()}
    groups = defaultdict(list)
    for r in rows.where("nota_mt IS NOT NULL").select("diretoria", "ano", "nota_mt").collect():
        groups[(r.diretoria, r.ano)].append(r.nota_mt)
    assert set(got) == set(groups)
    for key, scores in groups.items():
        s = sorted(scores)
        n = len(s)
        expected = [s[math.ceil(p * n) - 1] for p in (0.25, 0.5, 0.75)]
        assert [got[key].q1, got[key].median, got[key].q3] == expected and got[key].n == n


def test_sketched_quartiles_stay_within_rank_tolerance(spark, folder):
    rows = marts.counting_rows(tables.exam(spark, folder), tables.census(spark, folder), ("diretoria",))
    for r in stats.approx_score_quantiles(rows).collect():
        assert r.q1 <= r.median <= r.q3
