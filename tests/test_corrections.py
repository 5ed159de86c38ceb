"""Errata between two moments, erased candidates, and forecasts that learn from earlier years only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boletim.operators import corrections, forecast, marts
from boletim.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_are_the_difference_of_two_profiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exam, census = tables.exam(spark, folder), tables.census(spark, folder)
    before, after = dt.datetime(2021, 7, 1), dt.datetime(2023, 3, 1)

    def figures(moment):
        profile = marts.school_profile(exam.where(F.col("ingested_at") <= F.lit(moment)), census.where(F.col("updated_at") <= F.lit(moment)))
        return {(r.co_escola, r.ano): r for r in profile.collect()}

    old, new = figures(before), figures(after)
    expected = {}
    for key in old.keys() | new.keys():
        for name in corrections.FIGURES:
            a, b = (rows[key][name] if key in rows else None for rows in (old, new))
            if (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-6):
                expected[(*key, name)] = (a, b, key not in old)
    got = {(r.co_escola, r.ano, r.measure): (r.old_value, r.new_value, r.is_new) for r in corrections.publication_changes(exam, census, before, after).collect()}
    assert expected and got == {key: pytest.approx(row) for key, row in expected.items()}
    assert corrections.publication_changes(exam, census, before, before).count() == 0


def test_erased_candidates_are_gone_and_others_stay(spark, sf01):
    exam, requests = tables.exam(spark, sf01), tables.read_table(spark, sf01, tables.ERASURES)
    erased = {"".join(ch for ch in r.NU_INSCRICAO or "" if ch in "0123456789") for r in requests.where("withdrawn_at is null").collect()}
    remaining = corrections.without_erased(exam, requests)
    expected = exam.where(~F.col("NU_INSCRICAO").isin(list(erased)))
    assert 0 < remaining.count() < exam.count()
    assert remaining.exceptAll(expected).isEmpty() and expected.exceptAll(remaining).isEmpty()


def test_forecast_learns_from_earlier_years_and_beats_the_last_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    profile = marts.school_profile(tables.exam(spark, folder), tables.census(spark, folder)).checkpoint()
    rows = forecast.score_forecast(profile, 2023)
    actual = profile.where("ano = 2023").select("co_escola", "avg_mt")
    error = rows.join(actual, "co_escola").agg(F.avg(F.abs(F.col("forecast") - F.col("avg_mt"))), F.avg(F.abs(F.col("last_avg_mt") - F.col("avg_mt")))).first()
    assert error[0] <= 0.95 * error[1]
    changed = profile.withColumn("avg_mt", F.when(F.col("ano") < 2023, F.col("avg_mt")).otherwise(F.lit(1.0)))
    assert sorted(rows.collect()) == sorted(forecast.score_forecast(changed, 2023).collect())
    one_year = profile.where("ano = 2022")
    alone = forecast.score_forecast(one_year, 2023)
    assert alone.where("forecast is null or isnan(forecast)").count() == 0
    assert alone.count() == one_year.where("avg_mt is not null").count()
