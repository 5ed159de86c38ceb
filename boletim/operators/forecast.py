"""Next year's maths mean of each school, learned from how earlier years followed on each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates whose mean moves as much by chance as schools differ from each other, if nothing can be learned.
DEFAULT_WEIGHT = 20.0


def score_forecast(profile: DataFrame, ano: int) -> DataFrame:
    """The expected maths mean in `ano` of every school that has one in the year before.

    A school's level is the mean of its yearly distances from the national
    mean, weighted by candidates, and drawn towards 0 the fewer candidates it
    had.  How strongly is learned from the spread between and within schools in
    earlier years.  The forecast adds the level to the last national mean.  Only
    years before `ano` are used.
    """
    past = profile.where((F.col("ano") < ano) & F.col("avg_mt").isNotNull()).select("co_escola", "ano", "avg_mt", "count_inscritos")
    national = past.groupBy("ano").agg(F.avg("avg_mt").alias("_national"))
    rows = past.join(national, "ano").withColumn("_distance", F.col("avg_mt") - F.col("_national"))

    # squared steps between neighbouring years: twice the chance variance of one candidate, over the candidates
    years = Window.partitionBy("co_escola").orderBy("ano")
    before, earlier = F.lag("_distance").over(years), F.lag("count_inscritos").over(years)
    share = 1 / F.col("count_inscritos") + 1 / earlier
    steps = rows.select("*", ((F.col("_distance") - before) ** 2 / share).alias("_chance"), (F.col("_distance") * before).alias("_lasting"))
    # the product of neighbouring years keeps what lasts, chance cancels out
    spread = steps.agg(F.avg("_chance").alias("_chance"), F.avg("_lasting").alias("_lasting"))
    learned = F.when((F.col("_lasting") > 0) & F.col("_chance").isNotNull(), F.col("_chance") / F.col("_lasting"))

    def at_last(value: Column) -> Column:
        return F.max(F.when(F.col("ano") == ano - 1, value))

    schools = rows.groupBy("co_escola").agg(
        F.sum(F.col("_distance") * F.col("count_inscritos")).alias("_sum"),
        F.sum("count_inscritos").alias("_candidates"),
        at_last(F.col("avg_mt")).alias("last_avg_mt"),
        at_last(F.col("_national")).alias("_base"),
    )
    # one row of learned figures
    weight = spread.select(F.coalesce(learned, F.lit(DEFAULT_WEIGHT)).alias("_weight"))
    known = schools.where(F.col("last_avg_mt").isNotNull()).withColumn("_weight", weight.scalar())
    forecast = F.col("_base") + F.col("_sum") / (F.col("_candidates") + F.col("_weight"))
    return known.select("co_escola", "last_avg_mt", forecast.alias("forecast"))
