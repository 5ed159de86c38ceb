"""Jobs behind the dashboard: KPIs, statistics and widget tables.

Each job reads the landing tables from `data_dir`, builds the school-year
profile or the counting rows, and returns the widget's table.  Where a
widget needs a choice (a school, a year, a municipality), the job takes
it from the data: the latest year, the school with most candidates, and
so on, so the same job runs on any folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators import explore, marts, search, stats, views
from boletim.sources import tables
from boletim.sources.parquet_files import write_partitioned
from boletim.sources.storage import run_folder, shared_root


def _exam_census(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.exam(spark, data_dir), tables.census(spark, data_dir)


def _profile(spark: SparkSession, data_dir: str, with_sums: bool = False) -> DataFrame:
    exam, census = _exam_census(spark, data_dir)
    return marts.school_profile(exam, census, with_sums=with_sums)


def _kept_profile(spark: SparkSession, data_dir: str, with_sums: bool = False) -> DataFrame:
    """The profile, computed at once and kept in the shared folder, for jobs that use it several times."""
    shared_root(spark)
    return _profile(spark, data_dir, with_sums).checkpoint()


def _rows(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    exam, census = _exam_census(spark, data_dir)
    return marts.counting_rows(exam, census, attributes)


def _schools(spark: SparkSession, data_dir: str) -> DataFrame:
    exam, census = _exam_census(spark, data_dir)
    return marts.school_stats(exam, census)


def latest_year(census: DataFrame) -> int:
    """The latest census year."""
    return census.agg(F.max("ano")).first()[0]


def busiest_school(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """The school with most counting candidates in the latest year (ties: lowest code)."""
    exam, census = _exam_census(spark, data_dir)
    ano = latest_year(census)
    schools = marts.school_stats(exam.where(F.col("ano") == ano), census.where(F.col("ano") == ano))
    top = schools.orderBy(F.desc("count_inscritos"), "co_escola").select("co_escola").first()
    return top["co_escola"], ano


# ---------------------------------------------------------------------------
# KPIs
# ---------------------------------------------------------------------------


def kpi_subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per subject and year, overall, per board and per municipality."""
    return stats.kpi_subject_means(_schools(spark, data_dir))


def kpi_yoy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall maths mean per year and its change on the previous year."""
    return stats.kpi_yoy_delta(_schools(spark, data_dir), "mt", None)


def kpi_lab_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maths gap between candidates of schools with and without a laboratory, with Cohen's d."""
    return stats.kpi_lab_effect(_schools(spark, data_dir))


def kpi_socio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the school socio index per year."""
    return stats.kpi_socio(_profile(spark, data_dir))


def kpi_intra_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean within-school standard deviation of maths scores per year."""
    return stats.kpi_intra_school(_schools(spark, data_dir))


def kpi_inter_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of school maths means per year."""
    return stats.kpi_inter_school(_profile(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline cards for the latest year, unfiltered."""
    exam, census = _exam_census(spark, data_dir)
    return stats.kpi_cards(marts.school_stats(exam, census), latest_year(census))


# ---------------------------------------------------------------------------
# Statistics
# ---------------------------------------------------------------------------


def socio_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socio index against school maths mean with the yearly least-squares line."""
    return stats.socio_regression(_profile(spark, data_dir))


def multi_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maths mean on socio index and the three facility flags, per year."""
    return stats.multi_factor_regression(_profile(spark, data_dir))


def infra_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of facility flags and index with the five subject means, per year."""
    return stats.infra_correlation(_profile(spark, data_dir))


def score_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maths box plot figures per school and year."""
    exam, census = _exam_census(spark, data_dir)
    return stats.score_boxplot(marts.score_frequencies(exam, census, "mt"))


def top_bottom_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best and ten worst schools by maths mean per year."""
    return stats.top_bottom_schools(_profile(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maths quartiles per board and year, from per-school score frequencies."""
    exam, census = _exam_census(spark, data_dir)
    return stats.board_score_quantiles(marts.score_frequencies(exam, census, "mt", ("diretoria",)))


def approx_distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct candidates per year and exam municipality."""
    return stats.approx_distinct_candidates(tables.exam(spark, data_dir))


def maths_decline_low_infra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-infrastructure schools with a maths fall of at least 0.8 standard deviations."""
    return stats.maths_decline_low_infra(_profile(spark, data_dir))


def automatic_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly storytelling findings."""
    profile = _kept_profile(spark, data_dir, with_sums=True)
    return stats.automatic_insights(profile, profile.where(F.col("count_inscritos").isNotNull()))


def prioritize_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five schools with the best expected maths gain in the latest year."""
    exam, census = _exam_census(spark, data_dir)
    return stats.prioritize_interventions(marts.school_profile(exam, census), latest_year(census))


def board_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools, candidates, facility coverage and maths mean per board and year."""
    return stats.board_year_summary(_profile(spark, data_dir, with_sums=True))


def age_band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and mean scores per age band and year, over all exam rows."""
    return stats.age_band_scores(marts.exam_rows(tables.exam(spark, data_dir)))


def socio_bucket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """School counts and means per socio-economic bucket and year."""
    return stats.socio_bucket_scores(_profile(spark, data_dir))


# ---------------------------------------------------------------------------
# Widget tables
# ---------------------------------------------------------------------------


def scores_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam row as one row per subject."""
    return explore.scores_by_subject(tables.exam(spark, data_dir))


def school_time_series(spark: SparkSession, data_dir: str, escola: str | None = None, ano: int | None = None) -> DataFrame:
    """Measures of a school up to a year; by default the busiest school of the latest year."""
    school, last = _chosen_school(spark, data_dir, escola, ano)
    return explore.school_time_series(_profile(spark, data_dir), school, last)


def _chosen_school(spark: SparkSession, data_dir: str, escola: str | None, ano: int | None) -> tuple[str, int]:
    if escola is None:
        escola, latest = busiest_school(spark, data_dir)
    elif ano is None:
        latest = latest_year(tables.census(spark, data_dir))
    return escola, latest if ano is None else ano


def student_distribution(spark: SparkSession, data_dir: str, escola: str | None = None, ano: int | None = None) -> DataFrame:
    """Score distribution of a school in a year, in 50-point bins; by default the busiest of the latest year."""
    school, chosen = _chosen_school(spark, data_dir, escola, ano)
    return explore.student_distribution(_rows(spark, data_dir), school, chosen)


def school_aggregates(
    spark: SparkSession,
    data_dir: str,
    ano: int | None = None,
    municipio: str | None = None,
    rede: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """The aggregates endpoint for a year, a municipality and optionally a network.

    By default the latest year and its municipality with most schools.  The
    endpoint reads only the requested year of the profile at `published`;
    without one the profile is published first.
    """
    from boletim.plans.publish import publish_profile, read_profile

    exam, census = _exam_census(spark, data_dir)
    ano = latest_year(census) if ano is None else ano
    municipio = municipio or (
        census.where(F.col("ano") == ano)
        .groupBy("CO_MUNICIPIO")
        .agg(F.count_distinct("CO_ENTIDADE").alias("n"))
        .orderBy(F.desc("n"), "CO_MUNICIPIO")
        .first()["CO_MUNICIPIO"]
    )
    path = published or publish_profile(spark, exam, census)
    return explore.school_aggregates(read_profile(spark, path, [ano]), ano, municipio, rede)


def map_features(spark: SparkSession, data_dir: str, ano: int | None = None) -> DataFrame:
    """The municipal map layer of a year, by default the latest."""
    exam, census = _exam_census(spark, data_dir)
    schools = marts.school_stats(exam, census)
    return explore.map_features(schools, tables.municipalities(spark, data_dir), latest_year(census) if ano is None else ano)


DEMO_FILTERS = {
    "redes": ["estadual", "municipal"],
    "socio_range": (0.2, 0.8),
    "age_range": (17, 19),
}


def dashboard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-years of the public networks, candidates aged 17-19, socio index 0.2-0.8."""
    exam, census = _exam_census(spark, data_dir)
    return explore.dashboard_filter(marts.current_schools(census), marts.exam_rows(exam), **DEMO_FILTERS)


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """All years of the schools picked as the best in maths of each year."""
    profile = _kept_profile(spark, data_dir)
    best = stats.top_bottom_schools(profile, "mt", 1).where(F.col("list") == "top").select("co_escola")
    return explore.cross_filter(profile, best)


SEARCH_TEXT = "sao"


def search_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools, municipalities and boards whose name contains "sao", accents ignored."""
    return explore.search_entities(
        tables.census(spark, data_dir), tables.municipalities(spark, data_dir), SEARCH_TEXT, 10
    )


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search over a freshly written index: only the lists that can hold a match are read."""
    path = run_folder(spark, "search_index")
    search.write_search_index(
        explore.searchable_entities(tables.census(spark, data_dir), tables.municipalities(spark, data_dir)), path
    )
    return search.indexed_search(spark, path, SEARCH_TEXT, 10)


def published_age_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's filters over a published table of sums by school and age, without the exam rows."""
    exam, census = _exam_census(spark, data_dir)
    path = run_folder(spark, "age_sums") + "/sums"
    write_partitioned(marts.age_sums(marts.exam_rows(exam)), path, ("ano",), cluster=False)
    sums = spark.read.parquet(path)
    return explore.dashboard_filter(marts.current_schools(census), sums, measure=marts.measures_of_ages, **DEMO_FILTERS)


def sketched_board_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maths quartiles per education board and year from quantile sketches kept per school."""
    path = run_folder(spark, "score_sketches") + "/sketches"
    write_partitioned(stats.score_sketches(*_exam_census(spark, data_dir)), path, ("ano",), cluster=False)
    return stats.sketched_quartiles(spark.read.parquet(path), ["diretoria", "ano"])


def saved_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of every saved dashboard view, within what its role may see."""
    exam, census = _exam_census(spark, data_dir)
    saved = tables.read_table(spark, data_dir, tables.VIEWS)
    return views.saved_view_figures(marts.current_schools(census), exam, tables.grants(spark, data_dir), saved)


def compare_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three schools with most candidates over all years, side by side."""
    profile = _profile(spark, data_dir)
    top = (
        profile.groupBy("co_escola")
        .agg(F.sum("count_inscritos").alias("n"))
        .where(F.col("n").isNotNull())
        .orderBy(F.desc("n"), "co_escola")
        .limit(3)
        .collect()
    )
    return explore.compare_schools(profile, [r.co_escola for r in top])


def school_facility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility gains and losses between consecutive census years."""
    return explore.school_facility_changes(tables.census(spark, data_dir))


def flag_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw facility values and how they read as flags."""
    return explore.flag_token_profile(tables.census(spark, data_dir))


def socio_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socio-economic index per school-year with candidates."""
    exam, census = _exam_census(spark, data_dir)
    return marts.socio_index(exam, census)
