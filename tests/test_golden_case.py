"""The hand-worked mart example: one year, one municipality, every awkward candidate."""

import hashlib

import pytest
from pyspark.sql import functions as F

from boletim.functions import pseudonym
from boletim.operators import marts, privacy

EXAM = [
    # registration, venue municipality, school, sex, age, MT, CN, CH, LC, essay
    ("001", "3524902", "A", "1", "17", "600", "500", "550", "520", "800"),
    ("002", "3524902", "A", "2", "18", "500", None, "450", "480", "600"),
    ("003", "3524902", "A", "1", "17", None, None, None, None, None),
    ("004", "3524902", "B", "2", "17", "450.5", "400", "abc", "410", "0"),
    ("005", "3524902", None, "1", "30", "700", "700", "700", "700", "700"),
    ("006", "3550308", "A", "2", "17", "900", "900", "900", "900", "900"),
    ("007", "3524902", "Z", "1", "19", "300", "300", "300", "300", "300"),
]
EXAM_COLUMNS = (
    "NU_INSCRICAO CO_MUNICIPIO_PROVA CO_ESCOLA TP_SEXO NU_IDADE NU_NOTA_MT NU_NOTA_CN NU_NOTA_CH NU_NOTA_LC NU_NOTA_REDACAO"
).split()
CENSUS = [
    ("A", "3524902", "1", "SIM", "true"),
    ("B", "3524902", "0", "sim", "S"),
    ("C", "3524902", None, "TRUE", "0"),
    ("D", "3550308", "1", "1", "1"),
]
CENSUS_COLUMNS = ["CO_ENTIDADE", "CO_MUNICIPIO", "LABORATORIO_CIENCIAS", "BIBLIOTECA", "INTERNET"]


@pytest.fixture()
def inputs(spark):
    exam = spark.createDataFrame(EXAM, EXAM_COLUMNS)
    census = spark.createDataFrame(CENSUS, CENSUS_COLUMNS)
    return exam, census


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_school_mart_matches_hand_worked_rows(inputs):
    exam, census = inputs
    mart = marts.school_mart(exam, census, municipios=["3524902"], year=2023)
    assert rows(mart) == [
        ("A", "3524902", 2023, 1, 1, 1, 550.0, 500.0, 500.0, 500.0, 700.0, 3, 3),
        ("B", "3524902", 2023, 0, 0, 1, 450.5, 400.0, None, 410.0, 0.0, 1, 1),
        ("C", "3524902", 2023, 0, 0, 0, None, None, None, None, None, None, 0),
    ]
    assert mart.schema.simpleString() == (
        "struct<CO_ESCOLA:string,codigo_municipio:string,ano:int,has_lab:int,has_library:int,has_internet:int,"
        "avg_mt:double,avg_cn:double,avg_ch:double,avg_lc:double,avg_redacao:double,count_inscritos:bigint,"
        "infra_index:int>"
    )


def test_without_exam_school_every_school_gets_municipal_means(inputs):
    exam, census = inputs
    mart = marts.school_mart(exam.drop("CO_ESCOLA"), census, municipios=["3524902"], year=2023)
    got = rows(mart.select("CO_ESCOLA", "avg_mt", "avg_cn", "avg_ch", "avg_lc", "avg_redacao", "count_inscritos"))
    expected = [(s, 510.1, 475.0, 500.0, 482.0, 480.0, 6) for s in ("A", "B", "C")]
    assert [(r[0], *[round(v, 6) for v in r[1:6]], r[6]) for r in got] == expected


def test_pseudonyms_match_the_hand_computed_digests(spark):
    # Made-up registration numbers; the salt is a test value.
    df = spark.createDataFrame([("001",), ("ação",), (None,)], "id string")
    got = [r[0] for r in df.select(pseudonym("id", "test-salt")).collect()]
    assert got[0] == "6e5f7adf643ba2fc4a24fd3c476d59baf85c099743a42d09963963bf314d7a7e"
    assert got[1] == "51264c47515cff2dffd7711fd93161a125caf8931ed1970e7efb5061d5efaa6d"
    assert got[2] is None
    assert got[0] == hashlib.sha256(b"test-salt001").hexdigest()


def test_fallback_pseudonym_hashes_sex_and_age(spark):
    df = spark.createDataFrame([("1", "17"), (None, None), ("2", None)], "TP_SEXO string, NU_IDADE string")
    got = [r[0] for r in privacy.pseudonymize_fallback(df, "test-salt").select("aluno_anon_id").collect()]
    assert got[0] == "c87cc7014bff1cb351358da9472686cee150782e0db11571ed8aabaa458f61ec"
    assert got[1] == hashlib.sha256(b"test-salt").hexdigest()
    assert got[2] == hashlib.sha256(b"test-salt2").hexdigest()
