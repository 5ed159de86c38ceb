"""What later deliveries changed in published figures, and what erasure requests removed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions import exam_municipality
from boletim.operators.marts import MEASURES, SCHOOL_KEY, current_schools, school_profile

FIGURES = ("has_lab", "has_library", "has_internet", "infra_index", *MEASURES, "count_inscritos", "socio_index")
SMALLEST_CHANGE = 0.000001


def publication_changes(exam: DataFrame, census: DataFrame, before: datetime, after: datetime | None = None) -> DataFrame:
    """Every school figure that differs between the profiles at two moments, as one row each.

    The profile at a moment is made of the exam rows loaded and the census rows
    released until then; without `after`, of all rows.  A figure counts as
    unchanged up to SMALLEST_CHANGE.  `is_new` marks school-years that the first
    profile lacks.
    """

    def until(moment: datetime | None) -> DataFrame:
        if moment is None:
            return school_profile(exam, census)
        return school_profile(exam.where(F.col("ingested_at") <= F.lit(moment)), census.where(F.col("updated_at") <= F.lit(moment)))

    def figures(profile: DataFrame, name: str) -> DataFrame:
        return profile.select("co_escola", "ano", F.array(*[F.col(c).cast("double") for c in FIGURES]).alias(name))

    both = figures(until(after), "new").join(figures(until(before), "old"), ["co_escola", "ano"], "full")
    measures = [
        F.struct(F.lit(name).alias("measure"), F.get("old", F.lit(i)).alias("old_value"), F.get("new", F.lit(i)).alias("new_value"))
        for i, name in enumerate(FIGURES)
    ]
    long = both.select("co_escola", "ano", F.col("old").isNull().alias("is_new"), F.inline(F.array(*measures)))
    old, new = F.col("old_value"), F.col("new_value")
    changed = F.coalesce(F.abs(new - old) > SMALLEST_CHANGE, old.isNull() != new.isNull())
    return long.where(changed).select("co_escola", "ano", "measure", "old_value", "new_value", "is_new")


def requested_number() -> Column:
    """The registration number of a request: its digits, NULL when there are none."""
    digits = F.regexp_replace("NU_INSCRICAO", "[^0-9]", "")
    return F.when(digits != "", digits)


def without_erased(exam: DataFrame, requests: DataFrame) -> DataFrame:
    """The exam rows of all candidates without a standing request to be erased."""
    standing = requests.where(F.col("withdrawn_at").isNull()).select(requested_number().alias("NU_INSCRICAO"))
    return exam.join(standing, "NU_INSCRICAO", "left_anti").select(exam.columns)


def erasure_report(exam: DataFrame, census: DataFrame, requests: DataFrame) -> DataFrame:
    """What each request removes: exam rows, their years, and the school-years whose figures change.

    Holds no registration number.  Exam rows are reduced to those of requested
    candidates before they meet the census.
    """
    asked = requests.select("request_id", F.col("withdrawn_at").isNotNull().alias("withdrawn"), requested_number().alias("number"))
    numbers = asked.where(~F.col("withdrawn")).select("number").distinct()
    rows = exam.select(
        F.col("NU_INSCRICAO").alias("number"),
        F.col("CO_ESCOLA").alias("co_escola"),
        "ano",
        exam_municipality(exam).alias("codigo_municipio"),
    ).join(numbers, "number", "left_semi")
    schools = current_schools(census).select(*SCHOOL_KEY, F.lit(True).alias("counts"))
    per_school = rows.groupBy("number", *SCHOOL_KEY).agg(F.count(F.lit(1)).alias("n")).join(schools, SCHOOL_KEY, "left")
    found = per_school.groupBy("number").agg(
        F.sum("n").alias("rows_erased"),
        F.sort_array(F.collect_set("ano")).alias("years"),
        F.count_distinct(F.when(F.col("counts"), F.struct("co_escola", "ano"))).alias("schools_changed"),
    )
    joined = asked.withColumn("number", F.when(~F.col("withdrawn"), F.col("number"))).join(found, "number", "left")
    status = F.when(F.col("withdrawn"), "withdrawn").when(F.col("rows_erased").isNotNull(), "erased").otherwise("unknown")
    return joined.select(
        "request_id",
        status.alias("status"),
        F.coalesce("rows_erased", F.lit(0)).alias("rows_erased"),
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
        F.coalesce("schools_changed", F.lit(0)).alias("schools_changed"),
    )
