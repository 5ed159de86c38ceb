"""Edge cases of normalisation, the mart, its partitioned files and the CSV reader."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from boletim.functions import clean_score, exam_municipality, facility_flag
from boletim.operators import explore, marts, normalize, stats
from boletim.plans.marts import load_school_mart, read_mart
from boletim.sources.csv_files import read_csv
from boletim.sources.parquet_files import write_partitioned
from boletim.sources.storage import run_folder


def explain_text(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def census_rows(spark, rows, columns=("CO_ENTIDADE", "CO_MUNICIPIO", "ano", "LABORATORIO_CIENCIAS", "BIBLIOTECA", "INTERNET")):
    return spark.createDataFrame(rows, list(columns))


def test_registration_municipality_wins_and_falls_back_row_by_row(spark):
    df = spark.createDataFrame([("1", "2", "3"), (None, "2", "3"), (None, None, "3")], "CO_MUNICIPIO_INSCRICAO string, CO_MUNICIPIO_PROVA string, CO_MUNICIPIO string")
    assert [r[0] for r in df.select(exam_municipality(df)).collect()] == ["1", "2", "3"]


def test_missing_municipality_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "CO_ESCOLA string")
    with pytest.raises(ValueError):
        normalize.normalize_exam(df)
    with pytest.raises(ValueError):
        normalize.normalize_census(df)


def test_census_without_school_code_is_an_error(spark):
    exam = spark.createDataFrame([("1", "A", "500")], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string")
    census = spark.createDataFrame([("1",)], "CO_MUNICIPIO string")
    with pytest.raises(ValueError):
        marts.school_mart(exam, census, year=2023)


def test_missing_facility_column_gives_null_flag_and_adds_zero(spark):
    exam = spark.createDataFrame([("1", "A", "500")], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string")
    census = spark.createDataFrame([("A", "1", "1", "S")], "CO_ENTIDADE string, CO_MUNICIPIO string, LABORATORIO_CIENCIAS string, BIBLIOTECA string")
    row = marts.school_mart(exam, census, year=2023).first()
    assert row.has_internet is None and row.infra_index == 2
    assert row.avg_redacao is None and row.avg_mt == 500.0


def test_flags_compare_exact_text_including_typed_columns(spark):
    df = spark.createDataFrame([(1, True, "1"), (0, False, " 1"), (None, None, "sim")], "a int, b boolean, c string")
    got = [tuple(r) for r in df.select(facility_flag("a"), facility_flag("b"), facility_flag("c")).collect()]
    assert got == [(1, 1, 1), (0, 0, 0), (0, 0, 0)]


def test_malformed_scores_clean_to_null(spark):
    values = ["612,5", "NaN", "inf", "Infinity", "", " 512.5 ", "0", "n/a", "1e3", "-5", ".5", "7."]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_score("s")).collect()]
    assert got == [None, None, None, None, None, 512.5, 0.0, None, None, None, None, None]


def test_same_school_in_two_years_gives_two_rows(spark):
    exam = spark.createDataFrame([("1", "A", "500", 2022), ("1", "A", "600", 2023)], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string, ano int")
    census = census_rows(spark, [("A", "1", 2022, "1", "1", "1"), ("A", "1", 2023, "0", "0", "0")])
    got = sorted((r.ano, r.avg_mt, r.count_inscritos) for r in marts.school_mart(exam, census).collect())
    assert got == [(2022, 500.0, 1), (2023, 600.0, 1)]


def test_two_municipalities_equal_the_union_of_single_runs(spark, sf001):
    from boletim.sources import tables

    exam, census = tables.exam(spark, sf001), tables.census(spark, sf001)
    codes = [r[0] for r in census.select("CO_MUNICIPIO").distinct().orderBy("CO_MUNICIPIO").limit(2).collect()]
    both = marts.school_mart(exam, census, municipios=codes)
    single = marts.school_mart(exam, census, municipios=[codes[0]]).unionByName(
        marts.school_mart(exam, census, municipios=[codes[1]])
    )
    assert both.exceptAll(single).count() == 0 and single.exceptAll(both).count() == 0


def test_repeated_census_row_repeats_in_mart(spark):
    exam = spark.createDataFrame([("1", "A", "500", 2023)], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string, ano int")
    census = census_rows(spark, [("A", "1", 2023, "1", "1", "1")] * 2)
    assert marts.school_mart(exam, census).count() == 2


def test_second_load_keeps_the_first_partition(spark):
    exam = spark.createDataFrame(
        [("1", "A", "500", 2022), ("1", "A", "600", 2023)], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string, ano int"
    )
    census = census_rows(spark, [("A", "1", 2022, "1", "1", "1"), ("A", "1", 2023, "0", "0", "0")])
    path = run_folder(spark, "test_loads") + "/mart"
    load_school_mart(exam, census, path, years=[2022])
    load_school_mart(exam, census, path, years=[2023])
    assert sorted(r.ano for r in read_mart(spark, path).collect()) == [2022, 2023]


def test_empty_selection_fails_and_leaves_output_untouched(spark):
    exam = spark.createDataFrame([("1", "A", "500", 2022)], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string, ano int")
    census = census_rows(spark, [("A", "1", 2022, "1", "1", "1")])
    path = run_folder(spark, "test_empty") + "/mart"
    load_school_mart(exam, census, path)
    with pytest.raises(ValueError):
        load_school_mart(exam, census, path, municipios=["9999999"])
    assert read_mart(spark, path).count() == 1


def test_writer_needs_a_partition_column(spark):
    with pytest.raises(ValueError):
        write_partitioned(spark.createDataFrame([(1,)], "x int"), run_folder(spark, "test_nopart") + "/t")


def test_codes_with_leading_zeros_read_back_as_text(spark):
    exam = spark.createDataFrame([("0012", "A", "500", 2023)], "CO_MUNICIPIO_PROVA string, CO_ESCOLA string, NU_NOTA_MT string, ano int")
    census = census_rows(spark, [("A", "0012", 2023, "1", "1", "1")])
    path = run_folder(spark, "test_zeros") + "/mart"
    load_school_mart(exam, census, path)
    df = read_mart(spark, path, [2023], ["0012"])
    assert [r.codigo_municipio for r in df.collect()] == ["0012"]
    plan = explain_text(df)
    assert "PartitionFilters: [isnotnull(ano" in plan and "mart/ano=2023/codigo_municipio=0012]" in plan


def test_semicolon_latin1_and_doubled_quotes_read_intact(spark):
    folder = run_folder(spark, "test_csv")
    path = os.path.join(folder.removeprefix("file:"), "old.csv")
    # Made-up delivery in the older layout.
    text = 'NU_INSCRICAO;NO_MUNICIPIO_PROVA;NU_NOTA_MT\n001;"São ""Paulo""; centro";612.5\n'
    with open(path, "wb") as f:
        f.write(text.encode("iso-8859-1"))
    row = read_csv(spark, path, sep=";", encoding="ISO-8859-1").first()
    assert (row.NU_INSCRICAO, row.NO_MUNICIPIO_PROVA, row.NU_NOTA_MT) == ("001", 'São "Paulo"; centro', "612.5")


def test_header_order_differing_from_schema_is_an_error(spark):
    folder = run_folder(spark, "test_csv_schema")
    path = os.path.join(folder.removeprefix("file:"), "d.csv")
    with open(path, "w") as f:
        f.write("b,a\n1,2\n")
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    with pytest.raises(Exception):
        read_csv(spark, path, schema=schema).collect()


def test_gap_between_years_gives_null_change(spark):
    rows = spark.createDataFrame([("A", 2020, 500.0), ("A", 2022, 520.0), ("A", 2023, 530.0)], "co_escola string, ano int, nota_mt double")
    got = {r.ano: (r.prev_mean, r.delta) for r in stats.kpi_yoy_delta(stats.per_school(rows), "mt", "co_escola").collect()}
    assert got == {2020: (None, None), 2022: (None, None), 2023: (520.0, 10.0)}


def test_constant_flag_and_single_scores_give_null_statistics(spark):
    rows = spark.createDataFrame([("A", 2023, 500.0, 1), ("B", 2023, 600.0, 1)], "co_escola string, ano int, nota_mt double, has_lab int")
    schools = stats.per_school(rows, ["has_lab"])
    effect = stats.kpi_lab_effect(schools).first()
    assert effect.n_without == 0 and effect.cohen_d is None and effect.gap is None
    assert stats.kpi_intra_school(schools).count() == 0
    profile = spark.createDataFrame(
        [("A", 2023, 1, 1, 1, 3, 500.0, 500.0, 500.0, 500.0, 500.0, 0.5)],
        "co_escola string, ano int, has_lab int, has_library int, has_internet int, infra_index int, avg_mt double, avg_cn double, avg_ch double, avg_lc double, avg_redacao double, socio_index double",
    )
    assert all(r.r is None for r in stats.infra_correlation(profile).collect())
    assert stats.socio_regression(profile).first().slope is None


def test_ties_at_the_cut_go_to_the_lower_school_code(spark):
    profile = spark.createDataFrame(
        [(f"S{i:02d}", 2023, "n", 500.0 if i >= 9 else 600.0 + i) for i in range(12)], "co_escola string, ano int, nome string, avg_mt double"
    )
    top = stats.top_bottom_schools(profile, "mt", 10).where(F.col("list") == "top").orderBy("position").collect()
    assert [r.co_escola for r in top][-2:] == ["S00", "S09"]


def test_more_than_three_schools_to_compare_is_an_error(spark):
    with pytest.raises(ValueError):
        explore.compare_schools(spark.createDataFrame([], "co_escola string, ano int"), ["a", "b", "c", "d"])


def test_constant_scores_have_no_effect_size(spark):
    scores = [0.1 + 37.7 * i for i in range(25)]
    rows = [(f"S{s}", 1990 + y, score, s % 2) for y, score in enumerate(scores) for s in range(7) for _ in range(5 + s)]
    schools = stats.per_school(spark.createDataFrame(rows, "co_escola string, ano int, nota_mt double, has_lab int"), ["has_lab"])
    effects = stats.kpi_lab_effect(schools).collect()
    assert len(effects) == 25 and all(row.cohen_d is None for row in effects)


def test_constant_regressor_has_no_coefficients(spark):
    draw = random.Random(2)
    rows = [
        (2000 + y, draw.uniform(400, 600), 0.05 + 0.07 * y, draw.randint(0, 1), draw.randint(0, 1), draw.randint(0, 1))
        for y in range(12)
        for _ in range(40)
    ]
    profile = spark.createDataFrame(rows, "ano int, avg_mt double, socio_index double, has_lab int, has_library int, has_internet int")
    found = stats.multi_factor_regression(profile).collect()
    assert len(found) == 60 and all(row.coefficient is None and row.r2 is None for row in found)


def test_searched_code_ignores_case_and_padding_like_names(spark):
    census = spark.createDataFrame([("123", 2023, "Escola A", None)], "CO_ENTIDADE string, ano int, NO_ENTIDADE string, updated_at timestamp")
    places = spark.createDataFrame([], "CO_MUNICIPIO string, NO_MUNICIPIO string, DIRETORIA string")
    assert [r.code for r in explore.search_entities(census, places, " 123").collect()] == ["123"]
