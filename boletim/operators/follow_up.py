"""Follow-up of schools and candidates: mobility, participation, trajectories, late deliveries, school map.

A candidate-year is the latest delivery of a candidate in an exam year, so
repeated and corrected rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import SUBJECTS, exam_municipality, mean_of_present
from boletim.operators.marts import CENSUS_TIE_ORDER, SCHOOL_KEY, latest_release
from boletim.operators.privacy import latest_delivery

DELIVERY_KEY = ("NU_INSCRICAO", "ano", "ingested_at", "source_file")
FIRST_DAY = ("NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_REDACAO")
SECOND_DAY = ("NU_NOTA_CN", "NU_NOTA_MT")
SMALLEST_STEP = 0.000001


def _schools(census: DataFrame, *columns: str) -> DataFrame:
    """The current census row of each school and year: its school key and the named census columns."""
    current = latest_release(census.select("CO_ENTIDADE", "ano", *CENSUS_TIE_ORDER, "CO_MUNICIPIO", *columns))
    return current.select(
        F.col("CO_ENTIDADE").alias("co_escola"), "ano", F.col("CO_MUNICIPIO").alias("codigo_municipio"), *columns
    )


def candidate_mobility(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Candidates per year and pair of municipalities who sat the exam outside their school's municipality.

    Candidate-years are counted per school and exam municipality before they
    meet the census.  Candidates without a school, or of a school that is not
    in that year's census, are left out.
    """
    candidates = latest_delivery(exam.select(*DELIVERY_KEY, "CO_ESCOLA", "CO_MUNICIPIO_PROVA"))
    counts = (
        candidates.where(F.col("CO_ESCOLA").isNotNull())
        .groupBy(F.col("CO_ESCOLA").alias("co_escola"), "ano", F.col("CO_MUNICIPIO_PROVA").alias("municipio_prova"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    schools = _schools(census).withColumnRenamed("codigo_municipio", "municipio_escola")
    return (
        counts.join(schools, ["co_escola", "ano"])
        .where(F.col("municipio_escola") != F.col("municipio_prova"))
        .groupBy("ano", "municipio_escola", "municipio_prova")
        .agg(F.sum("n").alias("candidates"))
    )


def exam_participation(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Enrolled students, candidates and exam days attended, per school and year.

    A score field that is not NULL, whatever its text, means the candidate
    attended that day.  Enrolment that is not a whole number is NULL.
    """
    fields = ("CO_ESCOLA", "CO_MUNICIPIO_INSCRICAO", "CO_MUNICIPIO_PROVA", *FIRST_DAY, *SECOND_DAY)
    latest = latest_delivery(exam.select(*DELIVERY_KEY, *fields))
    day1 = F.coalesce(*FIRST_DAY).isNotNull()
    day2 = F.coalesce(*SECOND_DAY).isNotNull()
    measures = latest.groupBy(
        F.col("CO_ESCOLA").alias("co_escola"), "ano", exam_municipality(latest).alias("codigo_municipio")
    ).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(day1).alias("day1"),
        F.count_if(day2).alias("day2"),
        F.count_if(day1 & day2).alias("both_days"),
    )
    enrolled = F.trim("QT_MATRICULAS")
    schools = _schools(census, "QT_MATRICULAS").withColumn(
        "enrolled", F.when(enrolled.rlike(r"\A[0-9]+\z"), enrolled.try_cast("long"))
    )
    joined = schools.join(measures, SCHOOL_KEY, "left").fillna(0, ["candidates", "day1", "day2", "both_days"])
    return joined.select(
        "co_escola",
        "ano",
        "enrolled",
        "candidates",
        "day1",
        "day2",
        "both_days",
        F.try_divide("both_days", "candidates").alias("attendance"),
        F.try_divide("candidates", "enrolled").alias("participation"),
    )


def school_trajectory(profile: DataFrame) -> DataFrame:
    """The longest series of consecutive years in which a school's maths mean rose, or fell.

    A missing year, a NULL mean or a change of at most SMALLEST_STEP ends a
    series.  Windows run over one school's years.
    """
    years = Window.partitionBy("co_escola").orderBy("ano")
    steps = profile.select(
        "co_escola", "ano", "avg_mt", F.lag("ano").over(years).alias("year_before"), F.lag("avg_mt").over(years).alias("mean_before")
    )
    change = F.when(F.col("year_before") == F.col("ano") - 1, F.col("avg_mt") - F.col("mean_before"))
    steps = steps.withColumn(
        "direction", F.when(change > SMALLEST_STEP, "growth").when(change < -SMALLEST_STEP, "decline")
    )
    turns = ~F.col("direction").eqNullSafe(F.lag("direction").over(years))
    runs = steps.withColumn("turn", turns.cast("int")).withColumn("run", F.sum("turn").over(years))
    return (
        runs.where(F.col("direction").isNotNull())
        .groupBy("co_escola", "run", "direction")
        .agg(
            (F.min("ano") - 1).alias("first_year"),
            F.max("ano").alias("last_year"),
            F.min_by("mean_before", "ano").alias("first_avg_mt"),
            F.max_by("avg_mt", "ano").alias("last_avg_mt"),
        )
        .select(
            "co_escola",
            "first_year",
            "last_year",
            "direction",
            (F.col("last_year") - F.col("first_year")).alias("years"),
            "first_avg_mt",
            "last_avg_mt",
            (F.col("last_avg_mt") - F.col("first_avg_mt")).alias("change"),
        )
    )


def first_publications(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Per year, the first moment with both an exam row and a census row; years without either are absent."""
    exams = exam.groupBy("ano").agg(F.min("ingested_at").alias("exam_at"))
    releases = census.groupBy("ano").agg(F.min("updated_at").alias("census_at"))
    return exams.join(releases, "ano").select("ano", F.greatest("exam_at", "census_at").alias("first_publication"))


def late_delivery_report(exam: DataFrame, census: DataFrame, publications: DataFrame | None = None) -> DataFrame:
    """Per source file and year, the rows that came after the year's first publication and the schools they change.

    `publications` holds (ano, first_publication); by default see
    `first_publications`.  Rows are counted per file, arrival and school
    before the joins.
    """
    published = first_publications(exam, census) if publications is None else publications
    arrivals = exam.groupBy(
        "source_file",
        "ano",
        "ingested_at",
        F.col("CO_ESCOLA").alias("co_escola"),
        exam_municipality(exam).alias("codigo_municipio"),
    ).agg(F.count(F.lit(1)).alias("n"))
    schools = _schools(census).withColumn("counts", F.lit(True))
    late = F.col("ingested_at") > F.col("first_publication")
    return (
        arrivals.join(published, "ano")
        .join(schools, SCHOOL_KEY, "left")
        .groupBy("source_file", "ano", "first_publication")
        .agg(
            F.sum("n").alias("total_rows"),
            F.sum(F.when(late, F.col("n"))).alias("late_rows"),
            F.max(F.when(late, F.col("ingested_at"))).alias("last_arrival"),
            F.sort_array(F.collect_set(F.when(late & F.col("counts"), F.col("co_escola")))).alias("schools"),
        )
        .where(F.col("late_rows") > 0)
        .select(
            "source_file",
            "ano",
            "first_publication",
            "total_rows",
            "late_rows",
            "last_arrival",
            F.size("schools").cast("long").alias("schools_changed"),
            "schools",
        )
    )


def school_positions(locations: DataFrame) -> DataFrame:
    """Each school's latest surveyed position that lies on the globe."""
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    latest = F.max(F.struct("surveyed_at", "latitude", "longitude")).alias("latest")
    return (
        locations.where(usable)
        .groupBy(F.col("CO_ENTIDADE").alias("co_escola"))
        .agg(latest)
        .select("co_escola", "latest.latitude", "latest.longitude")
    )


def school_map_features(profile: DataFrame, locations: DataFrame, ano: int) -> DataFrame:
    """One GeoJSON Feature per school of a year, with its mean score and tooltip figures.

    A school without a usable position keeps its row, with a null geometry.
    """
    rows = (
        profile.where(F.col("ano") == ano)
        .withColumn("nota_media", mean_of_present([F.col(f"avg_{s}") for s in SUBJECTS]))
        .join(school_positions(locations), "co_escola", "left")
    )
    point = F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when(F.col("latitude").isNotNull(), point).alias("geometry"),
        F.struct("co_escola", "nome", "nota_media", "count_inscritos", "infra_index", "socio_index").alias("properties"),
    )
    return rows.select(
        "co_escola",
        "nome",
        "codigo_municipio",
        "nota_media",
        "count_inscritos",
        "infra_index",
        "socio_index",
        "latitude",
        "longitude",
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
    )
