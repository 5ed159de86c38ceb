"""Properties: results do not depend on partitioning, no raw id is published, rules match plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boletim.functions import FACILITY_TRUE_TOKENS, clean_score, facility_flag, fold_python, fold_text
from boletim.operators import marts, privacy
from boletim.plans import publish
from boletim.sources import tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mart_does_not_depend_on_partitioning(spark, sf001):
    exam, census = tables.exam(spark, sf001), tables.census(spark, sf001)
    one = marts.school_mart(exam.coalesce(1), census.coalesce(1))
    many = marts.school_mart(exam.repartition(13, "NU_NOTA_MT"), census.repartition(5))
    rounded = [F.round(c, 9).alias(c) if c.startswith("avg_") else F.col(c) for c in one.columns]
    assert same(one.select(*rounded), many.select(*rounded))


def test_no_registration_number_reaches_a_published_table(spark, sf001):
    ids = {r[0] for r in tables.exam(spark, sf001).select("NU_INSCRICAO").distinct().collect()}
    published = [
        publish.students_table_build(spark, sf001),
        publish.anonymized_sample(spark, sf001),
        publish.apply_retention(spark, sf001),
    ]
    for df in published:
        assert "NU_INSCRICAO" not in df.columns
        text_columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for row in df.select(*text_columns).collect():
            assert not ids.intersection(v for v in row if v is not None)


def python_clean(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None


score_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[0-9]{1,4}(\.[0-9]{1,3})? ?\Z"),
    st.text(alphabet="0123456789.,-+eE naNifINF/", max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(score_text, min_size=1, max_size=30))
def test_score_cleaning_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_score("s")).collect()]
    assert got == [python_clean(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(FACILITY_TRUE_TOKENS), st.text(max_size=5)), min_size=1, max_size=30))
def test_facility_flags_match_exact_membership(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "f string")
    got = [r[0] for r in df.select(facility_flag("f")).collect()]
    assert got == [1 if v in FACILITY_TRUE_TOKENS else 0 for v in values]


latin_text = st.text(
    alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F, blacklist_categories=("Cs", "Cc")), max_size=20
)


@settings(max_examples=25, deadline=None)
@given(st.lists(latin_text, min_size=1, max_size=20))
def test_text_fold_matches_decomposition_on_latin_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(fold_text("t")).collect()]
    assert got == [fold_python(v) for v in values]


def test_pseudonym_is_stable_across_runs_and_salts_differ(spark):
    df = spark.createDataFrame([("123",)], "NU_INSCRICAO string")
    a = privacy.pseudonymize_id(df, "s1").first().aluno_anon_id
    b = privacy.pseudonymize_id(df, "s1").first().aluno_anon_id
    c = privacy.pseudonymize_id(df, "s2").first().aluno_anon_id
    assert a == b != c
