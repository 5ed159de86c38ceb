"""Small operators: column selection, aliases, renames, conforming, counting, bands, CSV typing."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from boletim.functions import band_start, integer_or_null, network_name, socio_row_index
from boletim.operators import normalize
from boletim.sources.csv_files import observe_row_count, read_csv, read_csv_back, write_csv
from boletim.sources.storage import run_folder


def test_select_existing_keeps_order_and_skips_missing(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert normalize.select_existing(df, ["c", "x", "a"]).columns == ["c", "a"]


def test_resolve_alias_and_rename(spark):
    df = spark.createDataFrame([("1", "2")], "COD_MUNICIPIO string, NU_NOTA_MT string")
    out = normalize.resolve_alias(df, ("CO_MUNICIPIO", "CO_MUNICIPIO_ESCOLA", "COD_MUNICIPIO"), "codigo_municipio", "municipality")
    out = normalize.rename_columns(out, {"NU_NOTA_MT": "nota_mt", "absent": "x"})
    assert out.columns == ["codigo_municipio", "nota_mt"]


def test_stamp_year_and_filters(spark):
    df = spark.createDataFrame([("1",), ("2",), (None,)], "m string")
    out = normalize.stamp_year(normalize.filter_values(df, "m", ["2", 1]), 2023)
    assert sorted(tuple(r) for r in out.collect()) == [("1", 2023), ("2", 2023)]


def test_conform_schema_matches_names_and_types(spark):
    df = spark.createDataFrame([("7", "x", "2023-01-02 03:04:05")], "ano string, extra string, INGESTED_AT string")
    target = StructType(
        [StructField("ano", IntegerType()), StructField("CO_ESCOLA", StringType()), StructField("ingested_at", TimestampNTZType())]
    )
    row = normalize.conform_schema(df, target).first()
    assert (row.ano, row.CO_ESCOLA, str(row.ingested_at)) == (7, None, "2023-01-02 03:04:05")
    bad = spark.createDataFrame([("seven",)], "ano string")
    assert normalize.conform_schema(bad, target).first().ano is None


def test_observed_row_count_needs_no_extra_scan(spark):
    df = spark.range(123)
    observed, observation = observe_row_count(df)
    observed.write.format("noop").mode("overwrite").save()
    assert observation.get["rows_read"] == 123


def test_bands_are_left_closed_with_null_below(spark):
    df = spark.createDataFrame([(v,) for v in (None, -1, 0, 16, 17, 19, 24, 25, 90)], "age int")
    got = [r[0] for r in df.select(band_start("age", [0, 17, 18, 19, 20, 25, 30])).collect()]
    assert got == [None, None, 0, 0, 17, 19, 20, 25, 30]


def test_integer_network_and_socio_rules(spark):
    df = spark.createDataFrame(
        [(" 12 ", "2", "16", "8"), ("1.5", "9", "17", None), (None, None, None, None)],
        "a string, dep string, SOCIO_RENDA string, SOCIO_ESCOLARIDADE string",
    )
    rows = df.select(integer_or_null("a"), network_name("dep"), socio_row_index()).collect()
    assert [tuple(r) for r in rows] == [(12, "estadual", 1.0), (None, None, None), (None, None, None)]


def test_inferred_csv_loses_leading_zeros_and_text_keeps_them(spark):
    folder = run_folder(spark, "test_infer").removeprefix("file:")
    path = os.path.join(folder, "codes.csv")
    with open(path, "w") as f:
        f.write("code,score\n001,5.5\n")
    assert read_csv(spark, path).first().code == "001"
    assert read_csv(spark, path, infer_schema=True).first().code == 1


def test_csv_export_round_trips_quotes_commas_breaks_and_nulls(spark):
    # Made-up school names with the characters a CSV export must quote.
    rows = [("1", 'Escola "Nova", Sul', 1.0000000000000002), ("2", "Linha\nquebrada", None), ("3", "Ação", 3.5)]
    df = spark.createDataFrame(rows, "code string, name string, score double")
    path = run_folder(spark, "test_export") + "/out"
    write_csv(df, path, single_file=True)
    back = read_csv_back(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert df.exceptAll(back).count() == 0 and back.where(F.col("score").isNull()).count() == 1


def test_cast_scores_cleans_present_score_columns_in_place(spark):
    df = spark.createDataFrame([("612,5", " 700 ", "x")], "NU_NOTA_MT string, NU_NOTA_CN string, other string")
    row = normalize.cast_scores(df, ["NU_NOTA_MT", "NU_NOTA_CN", "NU_NOTA_LC"]).first()
    assert (row.NU_NOTA_MT, row.NU_NOTA_CN, row.other) == (None, 700.0, "x")


def test_remove_pii_keeps_only_allowed_columns(spark):
    from boletim.operators import privacy

    # Made-up personal columns that an allow-list must drop.
    df = spark.createDataFrame([("h", 2023, "Maria", "123")], "aluno_anon_id string, ano int, NOME string, NU_INSCRICAO string")
    assert privacy.remove_pii(df).columns == ["aluno_anon_id", "ano"]
