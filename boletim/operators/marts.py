"""School-year marts: mean scores, candidate counts, facilities, socio index.

Every measure is aggregated from exam rows *before* it meets the census,
so the only data that crosses a join is one row per school, year and
exam municipality.  Spark aggregates partially on each executor before
the shuffle, so a school or municipality holding a large share of the
candidates never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions import (
    FACILITY_FLAGS,
    SCORE_COLUMNS,
    SUBJECTS,
    clean_score,
    exam_municipality,
    facility_flag,
    integer_or_null,
    network_name,
    socio_row_index,
)
from boletim.operators.normalize import (
    census_school_key,
    filter_years,
    infra_index,
    normalize_census,
    normalize_exam,
)

MART_COLUMNS = (
    "CO_ESCOLA",
    "codigo_municipio",
    "ano",
    "has_lab",
    "has_library",
    "has_internet",
    "avg_mt",
    "avg_cn",
    "avg_ch",
    "avg_lc",
    "avg_redacao",
    "count_inscritos",
    "infra_index",
)

MEASURES = tuple(f"avg_{s}" for s in SUBJECTS)


def score_means(prefix: str = "nota_") -> list[Column]:
    """avg_<subject> over the clean score columns, plus count_inscritos of all rows."""
    aggs = [F.avg(f"{prefix}{s}").alias(f"avg_{s}") for s in SUBJECTS]
    aggs.append(F.count(F.lit(1)).alias("count_inscritos"))
    return aggs


def agg_school_year(students: DataFrame) -> DataFrame:
    """Score means and candidate count per school, year and exam municipality.

    The municipality stays in the key so a candidate counts towards their
    school only where the two municipalities agree.  A NULL school forms
    its own group, which no census row will match.
    """
    return students.groupBy("CO_ESCOLA", "ano", "codigo_municipio_inscricao").agg(*score_means())


def agg_municipality_year(students: DataFrame) -> DataFrame:
    """The same measures per exam municipality and year."""
    return students.groupBy("codigo_municipio_inscricao", "ano").agg(*score_means())


def join_school(schools: DataFrame, agg: DataFrame) -> DataFrame:
    """Left join of census rows to the school aggregate on school, year and municipality."""
    right = agg.withColumnRenamed("codigo_municipio_inscricao", "codigo_municipio")
    return schools.join(right, ["CO_ESCOLA", "ano", "codigo_municipio"], "left")


def join_municipality(schools: DataFrame, agg: DataFrame) -> DataFrame:
    """Left join of census rows to the municipal aggregate; schools share their municipality's values."""
    right = agg.withColumnRenamed("codigo_municipio_inscricao", "codigo_municipio")
    return schools.join(right, ["codigo_municipio", "ano"], "left")


def school_mart(
    exam: DataFrame,
    census: DataFrame,
    years: Iterable[int] | None = None,
    municipios: Iterable[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """One row per selected census row: flags, score means, count and infra index.

    When the exam rows carry no school column, every school gets its
    municipality's means and count instead.  `year` stamps a single-year
    delivery that has no `ano` column; otherwise `ano` comes from the rows.
    """
    schools = normalize_census(census, municipios, year)
    schools = census_school_key(schools) if _has_school(schools) else None
    if schools is None:
        raise ValueError("the census has no school code column (CO_ESCOLA or CO_ENTIDADE)")
    schools = filter_years(schools, years)
    students = filter_years(normalize_exam(exam, municipios, year), years)
    if "CO_ESCOLA" in exam.columns:
        joined = join_school(schools, agg_school_year(students))
    else:
        joined = join_municipality(schools, agg_municipality_year(students.drop("CO_ESCOLA")))
    return infra_index(joined).select(*MART_COLUMNS)


def municipality_mart(
    exam: DataFrame,
    census: DataFrame,
    years: Iterable[int] | None = None,
    municipios: Iterable[str] | None = None,
) -> DataFrame:
    """The mart for exam data without school codes: schools carry municipal measures."""
    return school_mart(exam.drop("CO_ESCOLA"), census, years, municipios)


def _has_school(df: DataFrame) -> bool:
    return "CO_ESCOLA" in df.columns or "CO_ENTIDADE" in df.columns


# ---------------------------------------------------------------------------
# Current census, counting rows and the school-year profile
# ---------------------------------------------------------------------------

CENSUS_TIE_ORDER = ("updated_at", "LABORATORIO_CIENCIAS", "BIBLIOTECA", "INTERNET")


def latest_release(census: DataFrame, key=("CO_ENTIDADE", "ano"), order=CENSUS_TIE_ORDER) -> DataFrame:
    """Per key, the row that sorts last by `order` (later release wins).

    Implemented as a `max` over a struct, an aggregate that Spark combines
    partially before the shuffle, rather than a window that would sort
    every release of a key inside one task.
    """
    rest = [c for c in census.columns if c not in key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_r")
    out = census.groupBy(*key).agg(latest)
    return out.select(*key, *[F.col(f"_r.{c}").alias(c) for c in order + tuple(rest)]).select(
        *census.columns
    )


CURRENT_SCHOOL_COLUMNS = (
    "CO_ENTIDADE",
    "ano",
    "updated_at",
    "LABORATORIO_CIENCIAS",
    "BIBLIOTECA",
    "INTERNET",
    "NO_ENTIDADE",
    "CO_MUNICIPIO",
    "NO_MUNICIPIO",
    "DIRETORIA",
    "TP_DEPENDENCIA",
)


def current_schools(census: DataFrame) -> DataFrame:
    """The current census, one row per school and year, with the attributes jobs use.

    Only the columns used here enter the latest-release aggregate, so the
    census scan reads just those.
    """
    cur = latest_release(census.select(*CURRENT_SCHOOL_COLUMNS))
    return cur.select(
        F.col("CO_ENTIDADE").alias("co_escola"),
        "ano",
        F.trim("NO_ENTIDADE").alias("nome"),
        F.col("CO_MUNICIPIO").alias("codigo_municipio"),
        F.col("NO_MUNICIPIO").alias("nome_municipio"),
        F.col("DIRETORIA").alias("diretoria"),
        network_name("TP_DEPENDENCIA").alias("rede"),
        F.col("TP_DEPENDENCIA").alias("codigo_rede"),
        *[facility_flag(src).alias(flag) for src, flag in FACILITY_FLAGS.items()],
    ).withColumn(
        "infra_index",
        (F.col("has_lab") + F.col("has_library") + F.col("has_internet")).cast("int"),
    )


SocioBounds = dict[str, tuple[int, int]]


def exam_rows(exam: DataFrame, bounds: SocioBounds | None = None) -> DataFrame:
    """Exam rows reduced to what the analytics need: keys, clean scores, age, socio index.

    `bounds` gives the lowest and highest answer of each socio-economic question.
    """
    return exam.select(
        F.col("CO_ESCOLA").alias("co_escola"),
        F.col("ano"),
        exam_municipality(exam).alias("codigo_municipio"),
        *[clean_score(raw).alias(f"nota_{s}") for s, raw in SCORE_COLUMNS.items()],
        integer_or_null("NU_IDADE").alias("idade"),
        socio_row_index(bounds).alias("socio_row"),
    )


SCHOOL_KEY = ["co_escola", "ano", "codigo_municipio"]


def counting_rows(exam: DataFrame, census: DataFrame, attributes: Iterable[str] = ()) -> DataFrame:
    """Exam rows that count towards a current census school, with school attributes.

    A row counts when its year, school code and exam municipality match the
    school's latest census release.  Repeats count.  The census side is one
    row per school-year; Spark picks a broadcast or a shuffle join from its
    measured size at run time.
    """
    schools = current_schools(census).select(*SCHOOL_KEY, *attributes)
    return exam_rows(exam).join(schools, SCHOOL_KEY, "inner")


def profile_measures(rows: DataFrame) -> DataFrame:
    """Means, count and socio index per school key, from exam rows.

    Also keeps each subject's score sum, count and sample variance
    (`sum_<s>`, `n_<s>`, `var_<s>`) and range (`min_<s>`, `max_<s>`), so boards, municipalities, flags and
    cards roll up exact candidate-level means and variances from school
    rows instead of joining every exam row to its school.
    """
    return rows.groupBy(*SCHOOL_KEY).agg(
        *[F.avg(f"nota_{s}").alias(f"avg_{s}") for s in SUBJECTS],
        F.count(F.lit(1)).alias("count_inscritos"),
        F.avg("socio_row").alias("socio_index"),
        F.count("socio_row").alias("students_with_index"),
        *[F.sum(f"nota_{s}").alias(f"sum_{s}") for s in SUBJECTS],
        *[F.count(f"nota_{s}").alias(f"n_{s}") for s in SUBJECTS],
        *[F.var_samp(f"nota_{s}").alias(f"var_{s}") for s in SUBJECTS],
        *[F.min(f"nota_{s}").alias(f"min_{s}") for s in SUBJECTS],
        *[F.max(f"nota_{s}").alias(f"max_{s}") for s in SUBJECTS],
    )


def age_sums(rows: DataFrame) -> DataFrame:
    """Per school key and age, the candidates with the sum and number of each score and socio answer.

    A small table that answers any age range without the exam rows: means add
    up from sums, whatever ages are chosen.  Candidates without an age have a
    row of their own.
    """
    return rows.groupBy(*SCHOOL_KEY, "idade").agg(
        F.count(F.lit(1)).alias("candidates"),
        *[total(f"nota_{s}").alias(f"{name}_{s}") for s in SUBJECTS for name, total in (("sum", F.sum), ("n", F.count))],
        F.sum("socio_row").alias("sum_socio"),
        F.count("socio_row").alias("n_socio"),
    )


def measures_of_ages(sums: DataFrame) -> DataFrame:
    """The profile's measures per school key, from the rows of `age_sums` that are left after filtering."""
    return sums.groupBy(*SCHOOL_KEY).agg(
        *[F.try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(f"avg_{s}") for s in SUBJECTS],
        F.sum("candidates").alias("count_inscritos"),
        F.try_divide(F.sum("sum_socio"), F.sum("n_socio")).alias("socio_index"),
    )


ROLLUP_COLUMNS = tuple(f"{kind}_{s}" for kind in ("sum", "n", "var", "min", "max") for s in SUBJECTS)


PROFILE_COLUMNS = (
    "co_escola",
    "ano",
    "nome",
    "codigo_municipio",
    "nome_municipio",
    "diretoria",
    "rede",
    "has_lab",
    "has_library",
    "has_internet",
    "infra_index",
    "avg_mt",
    "avg_cn",
    "avg_ch",
    "avg_lc",
    "avg_redacao",
    "count_inscritos",
    "socio_index",
)


def school_profile(
    exam: DataFrame,
    census: DataFrame,
    rows: DataFrame | None = None,
    with_sums: bool = False,
    attributes: Iterable[str] = (),
) -> DataFrame:
    """The school-year profile the dashboard reads: one row per current census row.

    Mart measures plus name, network, board and socio-economic index.
    Schools without counting candidates keep NULL measures and count.
    `rows` lets a caller pass pre-filtered exam rows (see `exam_rows`);
    `with_sums` keeps the per-subject sums and counts for roll-ups, and
    `attributes` names further columns of `current_schools` to keep.
    """
    measures = profile_measures(rows if rows is not None else exam_rows(exam))
    cols = [*PROFILE_COLUMNS, *(ROLLUP_COLUMNS if with_sums else ()), *attributes]
    return current_schools(census).join(measures, SCHOOL_KEY, "left").select(*cols)


def school_stats(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Profile rows of school-years with counting candidates, with roll-up sums and variances.

    Exam rows are aggregated per (school, year, exam municipality) before
    the join, so only one row per school-year meets the census; a school
    holding a third of all candidates is reduced on every task first.
    """
    return school_profile(exam, census, with_sums=True).where(F.col("count_inscritos").isNotNull())


def score_frequencies(
    exam: DataFrame, census: DataFrame, subject: str = "mt", attributes: Iterable[str] = ()
) -> DataFrame:
    """Per counting school-year and distinct score, the number of candidates with it.

    Exam rows are reduced to (school, year, municipality, score) counts
    before the join; the table is bounded by schools times the score scale.
    `attributes` names school attributes to carry (such as `diretoria`).
    """
    if subject not in SUBJECTS:
        raise ValueError(f"unknown subject {subject!r}")
    score = F.col(f"nota_{subject}")
    freq = (
        exam_rows(exam)
        .where(score.isNotNull())
        .groupBy(*SCHOOL_KEY, score.alias("s"))
        .agg(F.count(F.lit(1)).alias("f"))
    )
    attributes = list(attributes)
    schools = current_schools(census).select(*SCHOOL_KEY, *attributes)
    how = "inner" if attributes else "left_semi"
    return freq.join(schools, SCHOOL_KEY, how).select("co_escola", "ano", *attributes, "s", "f")


def socio_index(exam: DataFrame, census: DataFrame, bounds: SocioBounds | None = None) -> DataFrame:
    """Socio-economic index per school-year with at least one counting row."""
    measures = profile_measures(exam_rows(exam, bounds))
    schools = current_schools(census).select(*SCHOOL_KEY)
    return measures.join(schools, SCHOOL_KEY, "inner").select(
        "co_escola", "ano", "socio_index", "students_with_index"
    )
