"""Pseudonymisation, the candidate table, samples, retention and row scoping.

Hashing is Spark's built-in `sha2`, so it runs in generated code next to
the scan.  It is pseudonymisation, not anonymity: a school with a single
candidate still exposes that candidate's scores in school-level tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.functions import SCORE_COLUMNS, clean_score, exam_municipality, integer_or_null, present, pseudonym


def read_secret(spark: SparkSession, path: str) -> Column:
    """The single line of the text file at `path`, for use as a salt.

    The line is read by a scalar subquery while the query runs, so the secret
    is neither a literal of a plan nor a setting of the session, and stays out
    of `explain` and the event log.  An empty file, or one of several lines,
    fails the query.
    """
    return F.coalesce(spark.read.text(path).scalar(), F.raise_error(F.lit("the secret file is empty")))


def pseudonymize_id(df: DataFrame, salt: str | Column, column: str = "NU_INSCRICAO") -> DataFrame:
    """Add `aluno_anon_id`, the salted SHA-256 of the registration number."""
    return df.withColumn("aluno_anon_id", pseudonym(column, salt))


FALLBACK_PARTS = ("TP_SEXO", "NU_IDADE")


def pseudonymize_fallback(df: DataFrame, salt: str | Column) -> DataFrame:
    """Hash sex and age joined by `_` when a delivery has no registration number.

    NULL parts are skipped, so the id is never NULL; it is shared by every
    candidate of one sex and age and must not be used as a key.
    """
    parts = [F.col(c).cast("string") for c in present(df, FALLBACK_PARTS)]
    joined = F.concat_ws("_", *parts) if parts else F.lit("")
    return df.withColumn("aluno_anon_id", pseudonym(joined, salt))


STUDENT_COLUMNS = (
    "aluno_anon_id",
    "ano",
    "codigo_municipio_inscricao",
    "CO_ESCOLA",
    "nota_mt",
    "nota_cn",
    "nota_ch",
    "nota_lc",
    "nota_redacao",
    "sexo",
    "idade",
    "socio_renda",
    "socio_escolaridade",
    "source_file",
    "ingested_at",
)


def students_table(exam: DataFrame, salt: str | Column) -> DataFrame:
    """The pseudonymised candidate table: hashed id, typed fields, allow-listed columns only.

    Columns are chosen by an allow-list, so a column added to a delivery
    can never leak into the table.
    """
    return exam.select(
        pseudonym("NU_INSCRICAO", salt).alias("aluno_anon_id"),
        F.col("ano"),
        exam_municipality(exam).alias("codigo_municipio_inscricao"),
        F.col("CO_ESCOLA"),
        *[clean_score(raw).alias(f"nota_{s}") for s, raw in SCORE_COLUMNS.items()],
        integer_or_null("TP_SEXO").alias("sexo"),
        integer_or_null("NU_IDADE").alias("idade"),
        integer_or_null("SOCIO_RENDA").alias("socio_renda"),
        integer_or_null("SOCIO_ESCOLARIDADE").alias("socio_escolaridade"),
        F.col("source_file"),
        F.col("ingested_at"),
    )


def remove_pii(df: DataFrame, allowed: Sequence[str] = STUDENT_COLUMNS) -> DataFrame:
    """Keep only allow-listed columns, in allow-list order."""
    return df.select(*present(df, allowed))


def latest_delivery(exam: DataFrame, key: Sequence[str] = ("NU_INSCRICAO", "ano")) -> DataFrame:
    """Per candidate-year, the row of the latest load (ties: greatest source file).

    A struct `max` aggregate, combined before the shuffle.
    """
    order = ["ingested_at", "source_file"]
    rest = [c for c in exam.columns if c not in key and c not in order]
    latest = F.max(F.struct(*order, *rest)).alias("_r")
    return exam.groupBy(*key).agg(latest).select(*key, "_r.*").select(*exam.columns)


def anonymized_sample(exam: DataFrame, salt: str | Column, n: int = 100) -> DataFrame:
    """The n smallest hashed ids per year, with their clean scores.

    Repeatable for a given salt.  Ids are ranked first, deliveries of one id
    sharing a rank.  That plans as a group limit: each task keeps the rows of
    its n smallest ids per year, so only those are shuffled, and the latest
    delivery is looked for among them alone.
    """
    w = Window.partitionBy("ano").orderBy("aluno_anon_id")
    rows = exam.select(
        "ano", pseudonym("NU_INSCRICAO", salt).alias("aluno_anon_id"), "ingested_at", "source_file", "CO_ESCOLA", *SCORE_COLUMNS.values()
    )
    sampled = rows.withColumn("sample_rank", F.dense_rank().over(w)).where(F.col("sample_rank") <= n)
    latest = latest_delivery(sampled, ("aluno_anon_id", "ano"))
    ranked = latest.select("*", *[clean_score(raw).alias(f"nota_{s}") for s, raw in SCORE_COLUMNS.items()])
    return ranked.select("ano", "sample_rank", "aluno_anon_id", "CO_ESCOLA", *[f"nota_{s}" for s in SCORE_COLUMNS])


QUASI_IDENTIFIERS = {"CO_ESCOLA": "co_escola", "TP_SEXO": "sexo", "NU_IDADE": "idade"}


def _release_levels(candidates: DataFrame, k: int) -> DataFrame:
    """For each combination of year and quasi-identifiers, the round that places its candidates, if any.

    Works on one row for each combination.  Within a year and school there are
    few of them, so windows over a school suffice; the last round, over a whole
    year, is an aggregate.
    """
    shown = list(QUASI_IDENTIFIERS.values())
    left = candidates.groupBy("ano", *shown).agg(F.count(F.lit(1)).alias("_left")).withColumn(
        "_level", F.when(F.col("_left") >= k, 1)
    )
    for level, keys in ((2, ["ano", "co_escola", "sexo"]), (3, ["ano", "co_escola"])):
        together = F.sum(F.when(F.col("_level").isNull(), F.col("_left"))).over(Window.partitionBy(*keys))
        left = left.withColumn("_together", together).withColumn(
            "_level", F.coalesce("_level", F.when(F.col("_together") >= k, level))
        )
    rest = left.where(F.col("_level").isNull()).groupBy("ano").agg(F.sum("_left").alias("_rest"))
    last = F.when(F.col("_rest") >= k, 4)
    return left.join(rest, "ano", "left").select("ano", *shown, F.coalesce("_level", last).alias("level"))


def k_anonymous_release(exam: DataFrame, k: int = 5) -> DataFrame:
    """Clean scores of each candidate and year without any id, in groups of at least k.

    Round 1 shows school, sex and age, round 2 school and sex, round 3 the
    school, round 4 none of them.  Each round places the candidates that share
    the shown values with at least k - 1 others whom no earlier round placed.
    Candidates left after the last round are withheld.  Values are compared as
    exact text, and NULL equals NULL.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    latest = latest_delivery(
        exam.select("NU_INSCRICAO", "ano", "ingested_at", "source_file", *QUASI_IDENTIFIERS, *SCORE_COLUMNS.values())
    )
    candidates = latest.select("ano", *[F.col(raw).alias(name) for raw, name in QUASI_IDENTIFIERS.items()], *SCORE_COLUMNS.values())
    levels = _release_levels(candidates, k).where(F.col("level").isNotNull()).alias("placed")
    same = [F.col(f"candidate.{c}").eqNullSafe(F.col(f"placed.{c}")) for c in QUASI_IDENTIFIERS.values()]
    rows = candidates.alias("candidate").join(levels, [F.col("candidate.ano") == F.col("placed.ano"), *same])
    return rows.select(
        "candidate.ano",
        "level",
        *[
            F.when(F.col("level") <= last, F.col(f"candidate.{name}")).alias(name)
            for last, name in ((3, "co_escola"), (2, "sexo"), (1, "idade"))
        ],
        *[clean_score(f"candidate.{raw}").alias(f"nota_{s}") for s, raw in SCORE_COLUMNS.items()],
    )


def apply_retention(df: DataFrame, as_of_year: int = 2023, keep_years: int = 5) -> DataFrame:
    """Rows whose year is inside the retention period (ano > as_of_year - keep_years)."""
    return df.where(F.col("ano") > as_of_year - keep_years)


def granted_boards(grants: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Distinct boards granted to any of the roles."""
    return grants.where(F.col("role").isin(list(roles))).select(F.col("DIRETORIA").alias("diretoria")).distinct()


def role_scope(df: DataFrame, grants: DataFrame, roles: Sequence[str], column: str = "diretoria") -> DataFrame:
    """Rows whose board is granted, exactly as written, to any of the roles.

    A semi join: a board granted twice does not repeat rows, and a NULL
    board is visible to no role.  The grants side is tiny and Spark
    broadcasts it from its measured size.
    """
    boards = granted_boards(grants, roles).withColumnRenamed("diretoria", column)
    return df.join(boards, column, "left_semi").select(*df.columns)
