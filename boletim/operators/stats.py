"""Dashboard statistics over the school-year profile and the counting rows.

Inputs are the shapes built in `boletim.operators.marts`:

* `profile` - one row per current census school-year with its measures;
* `schools` - profile rows of school-years with counting candidates, plus
  per-subject score sums, counts and sample variances (`school_stats`);
  candidate-level means and variances of any group of schools are rolled
  up from these, so exam rows are aggregated before they meet the census;
* `freq`    - counting candidates per school-year and distinct score;
* `rows`    - exam rows joined to their school, only where a statistic
  needs the scores themselves (approximate quantiles, one school's bins).

Every statistic is an algebraic Spark aggregate (count, avg, var_samp,
covar_samp, percentile) that is combined partially before its shuffle,
so a very large school, board or year is never gathered into one task.
Undefined statistics (one school, a constant variable) come out as NULL
rather than raising under ANSI mode.  Results are associations between
school attributes and scores, never causal effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from boletim.functions.shipping import ship_with_tasks

from boletim.functions import SUBJECTS, band_start, mean_of_present
from boletim.operators.marts import SCHOOL_KEY, current_schools, exam_rows

FACTORS = ("has_lab", "has_library", "has_internet", "infra_index")

ship_with_tasks(__name__)


def _score(subject: str) -> str:
    if subject not in SUBJECTS:
        raise ValueError(f"unknown subject {subject!r}; expected one of {SUBJECTS}")
    return f"nota_{subject}"


def _avg(subject: str) -> str:
    _score(subject)
    return f"avg_{subject}"


# ---------------------------------------------------------------------------
# Means per level
# ---------------------------------------------------------------------------


def per_school(rows: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """The `schools` shape from row-level scores (`nota_<s>` columns) grouped by school and year."""
    subjects = [s for s in SUBJECTS if f"nota_{s}" in rows.columns]
    return rows.groupBy("co_escola", "ano", *attributes).agg(
        F.count(F.lit(1)).alias("count_inscritos"),
        *[F.sum(f"nota_{s}").alias(f"sum_{s}") for s in subjects],
        *[F.count(f"nota_{s}").alias(f"n_{s}") for s in subjects],
        *[F.var_samp(f"nota_{s}").alias(f"var_{s}") for s in subjects],
        *[F.min(f"nota_{s}").alias(f"min_{s}") for s in subjects],
        *[F.max(f"nota_{s}").alias(f"max_{s}") for s in subjects],
    )


def _pooled(subject: str, condition: Column | None = None) -> tuple[Column, Column, Column]:
    """Aggregates (count, mean, sample variance) of the candidates of a group of schools.

    Combines per-school counts, sums and variances exactly: the pooled sum
    of squared deviations is the within-school part plus the between-school
    part, sum(M2_i) + sum(sum_i^2 / n_i) - S^2 / N.  It is exactly 0 when all
    scores agree, where the subtraction would leave rounding noise.
    """
    _score(subject)
    n, total, var = F.col(f"n_{subject}"), F.col(f"sum_{subject}"), F.col(f"var_{subject}")
    keep = (n > 0) if condition is None else (condition & (n > 0))
    big_n = F.sum(F.when(keep, n))
    big_s = F.sum(F.when(keep, total))
    within = F.sum(F.when(keep, F.coalesce(var * (n - 1), F.lit(0.0))))
    between = F.sum(F.when(keep, total * total / n))
    mean = F.try_divide(big_s, big_n)
    m2 = within + between - F.try_divide(big_s * big_s, big_n)
    alike = F.min(F.when(keep, F.col(f"min_{subject}"))) == F.max(F.when(keep, F.col(f"max_{subject}")))
    variance = F.try_divide(F.when(alike, 0.0).otherwise(F.greatest(m2, F.lit(0.0))), big_n - 1)
    return F.coalesce(big_n, F.lit(0)).cast("long"), mean, variance


def kpi_subject_means(schools: DataFrame) -> DataFrame:
    """Mean score per subject and year: overall, per board and per municipality.

    Candidate-level means rolled up from school sums in one grouping-sets
    aggregate: a single shuffle of school rows computes all three levels.
    """
    agg = schools.groupingSets(
        [["ano"], ["ano", "diretoria"], ["ano", "codigo_municipio"]],
        "ano",
        "diretoria",
        "codigo_municipio",
    ).agg(
        *[F.try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(f"avg_{s}") for s in SUBJECTS],
        F.sum("count_inscritos").cast("long").alias("candidates"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "diretoria").otherwise("municipio")
    )
    code = F.when(F.col("_gid") == 1, F.col("diretoria")).when(F.col("_gid") == 2, F.col("codigo_municipio"))
    return agg.select(
        level.alias("level"),
        "ano",
        code.cast("string").alias("group_code"),
        *[f"avg_{s}" for s in SUBJECTS],
        "candidates",
    )


def kpi_yoy_delta(
    schools: DataFrame,
    subject: str = "mt",
    by: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Mean of a subject per group and year, and its change on the year before.

    The previous mean is taken only from exactly `ano - 1`; a gap gives
    NULL.  The year filter applies after the previous mean is found.
    """
    if by not in (None, "diretoria", "codigo_municipio", "co_escola"):
        raise ValueError(f"cannot group by {by!r}")
    _score(subject)
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    means = schools.groupBy(group.alias("group_code"), "ano").agg(
        F.try_divide(F.sum(f"sum_{subject}"), F.sum(f"n_{subject}")).alias("mean")
    )
    w = Window.partitionBy("group_code").orderBy("ano")
    prev_mean = F.lag("mean").over(w)
    prev_ano = F.lag("ano").over(w)
    out = means.select(
        "group_code",
        "ano",
        "mean",
        F.when(prev_ano == F.col("ano") - 1, prev_mean).alias("prev_mean"),
    ).withColumn("delta", F.col("mean") - F.col("prev_mean"))
    if years is not None:
        out = out.where(F.col("ano").isin(list(years)))
    return out


def kpi_lab_effect(schools: DataFrame, subject: str = "mt", flag: str = "has_lab") -> DataFrame:
    """Score gap between candidates of schools with and without a facility, and Cohen's d.

    Both sides are pooled from school counts, sums and variances.  The
    effect size divides the gap by the pooled sample standard deviation;
    NULL when a side has fewer than two scores or no spread.
    """
    if flag not in ("has_lab", "has_library", "has_internet"):
        raise ValueError(f"unknown flag {flag!r}")
    n1, m1, v1 = _pooled(subject, F.col(flag) == 1)
    n0, m0, v0 = _pooled(subject, F.col(flag) == 0)
    stats = schools.groupBy("ano").agg(
        n1.alias("n_with"),
        n0.alias("n_without"),
        m1.alias("mean_with"),
        m0.alias("mean_without"),
        v1.alias("_v1"),
        v0.alias("_v0"),
    )
    a, b = F.col("n_with"), F.col("n_without")
    pooled = F.sqrt(F.try_divide((a - 1) * F.col("_v1") + (b - 1) * F.col("_v0"), a + b - 2))
    gap = F.col("mean_with") - F.col("mean_without")
    d = F.when((a >= 2) & (b >= 2) & (pooled > 0), F.try_divide(gap, pooled))
    return stats.select(
        "ano", "n_with", "n_without", "mean_with", "mean_without", gap.alias("gap"), d.alias("cohen_d")
    )


def kpi_socio(profile: DataFrame) -> DataFrame:
    """Unweighted mean and sample standard deviation of the school socio index per year."""
    return (
        profile.where(F.col("socio_index").isNotNull())
        .groupBy("ano")
        .agg(
            F.count(F.lit(1)).alias("schools"),
            F.avg("socio_index").alias("mean_socio"),
            F.stddev_samp("socio_index").alias("sd_socio"),
        )
    )


def kpi_intra_school(schools: DataFrame, subject: str = "mt") -> DataFrame:
    """Mean over schools of the within-school score standard deviation, per year.

    Each school's deviation comes from its own sample variance, computed
    while its exam rows were aggregated; schools with fewer than two scores
    drop out.
    """
    _score(subject)
    spread = schools.where(F.col(f"n_{subject}") >= 2).select("ano", F.sqrt(f"var_{subject}").alias("sd"))
    return spread.groupBy("ano").agg(F.count(F.lit(1)).alias("schools"), F.avg("sd").alias("mean_sd"))


def kpi_inter_school(profile: DataFrame, subject: str = "mt") -> DataFrame:
    """Spread between schools: SD, minimum, maximum and range of school means, per year."""
    v = _avg(subject)
    return (
        profile.where(F.col(v).isNotNull())
        .groupBy("ano")
        .agg(
            F.count(F.lit(1)).alias("schools"),
            F.stddev_samp(v).alias("sd_between"),
            F.min(v).alias("min_mean"),
            F.max(v).alias("max_mean"),
        )
        .withColumn("range_mean", F.col("max_mean") - F.col("min_mean"))
    )


# ---------------------------------------------------------------------------
# Regression and correlation
# ---------------------------------------------------------------------------


def _varies(x: Column) -> Column:
    """Aggregate: True when the values differ by more than rounding errors.

    A variance merged from several partitions may keep a little noise above 0
    where all values are equal, so it cannot tell.
    """
    low, high = F.min(x), F.max(x)
    return high - low > F.greatest(F.abs(low), F.abs(high)) * 1e-12


def _pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson r from sample moments; NULL for n < 2 or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(xs, ys), F.sqrt(F.var_samp(xs) * F.var_samp(ys)))
    return F.when(_varies(xs) & _varies(ys), r)


def socio_regression(profile: DataFrame, subject: str = "mt") -> DataFrame:
    """School socio index against mean score with a least-squares line, per year.

    Each point carries the year's slope, intercept and r2, its fitted value
    and residual.  The line is NULL for fewer than two points or constant x;
    r2 is also NULL for constant y.
    """
    y = _avg(subject)
    points = profile.where(F.col("socio_index").isNotNull() & F.col(y).isNotNull()).select(
        "co_escola", "ano", "socio_index", F.col(y).alias("score")
    )
    x, yy = F.col("socio_index"), F.col("score")
    line = points.groupBy("ano").agg(
        F.var_samp(x).alias("_vx"),
        F.var_samp(yy).alias("_vy"),
        F.covar_samp(x, yy).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(yy).alias("_my"),
        _varies(x).alias("_x_varies"),
        _varies(yy).alias("_y_varies"),
    )
    ok = F.col("_x_varies")
    slope = F.when(ok, F.try_divide(F.col("_cxy"), F.col("_vx")))
    line = line.select(
        "ano",
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & F.col("_y_varies"), F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy"))).alias("r2"),
    )
    fitted = F.col("intercept") + F.col("slope") * F.col("socio_index")
    return points.join(line, "ano").select(
        "co_escola",
        "ano",
        "socio_index",
        "score",
        "slope",
        "intercept",
        "r2",
        fitted.alias("fitted"),
        (F.col("score") - fitted).alias("residual"),
    )


def infra_correlation(profile: DataFrame) -> DataFrame:
    """Pearson r of each facility factor with each subject mean, per year, pairwise complete.

    Twenty rows per year: the profile is unpivoted to (factor, subject)
    pairs and one aggregate computes every pair.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("factor"),
                    F.lit(s).alias("subject"),
                    F.col(f).cast("double").alias("x"),
                    F.col(f"avg_{s}").alias("y"),
                )
                for f in FACTORS
                for s in SUBJECTS
            ]
        )
    ).alias("p")
    long = profile.select("ano", pairs).select("ano", "p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    r = _pearson(F.col("x"), F.col("y"))
    return long.groupBy("ano", "factor", "subject").agg(
        F.count(F.when(both, 1)).alias("n"), r.alias("_r")
    ).select("ano", "factor", "subject", "n", F.when(F.col("n") >= 2, F.col("_r")).alias("r"))


MFR_TERMS = ("intercept", "socio_index", "has_lab", "has_library", "has_internet")


def multi_factor_regression(profile: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Least squares of school maths mean on socio index and the three flags, per year.

    Each year reduces to its normal equations (X'X, X'y, y'y): one
    aggregate of 21 sums that Spark combines partially, whatever the
    number of schools.  Each year's 5x5 system is then solved by numpy in
    a task of its own.  Every column is first shifted by its smallest value
    of the year, so a constant one sums to exactly 0.  Coefficients and r2 are NULL when the solution is
    not unique (fewer than five rows, a constant or collinear regressor).
    """
    regressors = ["socio_index", "has_lab", "has_library", "has_internet"]
    train = profile.where(F.col("avg_mt").isNotNull() & F.col("socio_index").isNotNull()).select(
        "ano",
        F.col("avg_mt").alias("y"),
        *[F.col(c).cast("double").alias(c) for c in regressors],
    )
    least = train.groupBy("ano").agg(*[F.min(c).alias(f"least_{c}") for c in ("y", *regressors)])
    train = train.join(least, "ano").withColumns({c: F.col(c) - F.col(f"least_{c}") for c in ("y", *regressors)})
    xs = [F.lit(1.0)] + [F.col(c) for c in regressors]
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(5):
        for j in range(i, 5):
            sums.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(xs[i] * F.col("y")).alias(f"xy_{i}"))
    sums += [F.sum(F.col("y") * F.col("y")).alias("yy"), F.sum("y").alias("sy")]
    sums += [F.min(f"least_{c}").alias(f"least_{c}") for c in ("y", *regressors)]
    normal = train.groupBy("ano").agg(*sums)

    schema = StructType(
        [
            StructField("ano", normal.schema["ano"].dataType),
            StructField("term", StringType()),
            StructField("coefficient", DoubleType()),
            StructField("n", LongType()),
            StructField("r2", DoubleType()),
        ]
    )

    def solve(pdf):
        import numpy as np
        import pandas as pd

        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            xtx = np.zeros((5, 5))
            for i in range(5):
                for j in range(i, 5):
                    xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
            xty = np.array([row[f"xy_{i}"] for i in range(5)])
            coef, r2 = None, None
            if n >= 5:
                # Unique iff X'X is non-singular; test the rank on the correlation
                # scale so the units of the regressors do not matter.
                mean = xtx[0] / n
                cov = xtx[1:, 1:] / n - np.outer(mean[1:], mean[1:])
                scale = np.sqrt(np.clip(np.diag(cov), 0, None))
                if np.all(scale > tolerance):
                    corr = cov / np.outer(scale, scale)
                    if np.linalg.matrix_rank(corr, tol=tolerance) == 4:
                        coef = np.linalg.solve(xtx, xty)
                        sst = row["yy"] - row["sy"] ** 2 / n
                        sse = row["yy"] - 2 * coef @ xty + coef @ xtx @ coef
                        r2 = float(1 - sse / sst) if sst > tolerance * max(1.0, row["yy"]) else None
                        coef[0] += row["least_y"] - sum(coef[i + 1] * row[f"least_{c}"] for i, c in enumerate(regressors))
            for k, term in enumerate(MFR_TERMS):
                out.append(
                    {
                        "ano": row["ano"],
                        "term": term,
                        "coefficient": None if coef is None else float(coef[k]),
                        "n": n,
                        "r2": r2,
                    }
                )
        return pd.DataFrame(out, columns=schema.fieldNames())

    return normal.groupBy("ano").applyInPandas(solve, schema)


# ---------------------------------------------------------------------------
# Distributions and rankings
# ---------------------------------------------------------------------------


def merge_frequencies(freq: DataFrame, key: Sequence[str]) -> DataFrame:
    """Score frequencies of larger groups, summed from those of schools."""
    return freq.groupBy(*key, "s").agg(F.sum("f").alias("f"))


def score_boxplot(freq: DataFrame, key: Sequence[str] = ("co_escola", "ano")) -> DataFrame:
    """Box plot per group, by default a school-year: interpolated quartiles, whiskers within 1.5 IQR, outliers.

    `freq` holds, per group and distinct score `s`, its number of
    candidates `f` (see `marts.score_frequencies`).  A group's rows are at
    most one per score on the scale, so every step is bounded whatever the
    group's size.  Cumulative counts over each group give the score at any
    rank; quartiles interpolate linearly at position p * (n - 1); whiskers
    and outliers are then one aggregate on the same partitioning, so the
    frequencies are shuffled once and read once.
    """
    school = Window.partitionBy(*key)
    upto = school.orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = freq.select(*key, "s", "f", F.sum("f").over(upto).alias("cum"), F.sum("f").over(school).alias("n"))

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("cum") > rank, F.col("s"))).over(school)

    def quantile(p: float) -> Column:
        position = F.lit(p) * (F.col("n") - 1)
        lower, upper = F.floor(position), F.ceil(position)
        low_value, high_value = at_rank(lower), at_rank(upper)
        return F.when(lower == upper, low_value).otherwise(
            (upper - position) * low_value + (position - lower) * high_value
        )

    boxed = ranked.select(
        *key, "s", "f", "n", quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    out = boxed.groupBy(*key, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("s") >= low, F.col("s"))).alias("lower_whisker"),
        F.max(F.when(F.col("s") <= high, F.col("s"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("s") < low) | (F.col("s") > high), F.col("f"))), F.lit(0)).alias("outliers"),
    )
    return out.select(
        *key,
        F.col("n").cast("long").alias("n"),
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        F.col("iqr").cast("double").alias("iqr"),
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"),
    )


def top_bottom_schools(profile: DataFrame, subject: str = "mt", k: int = 10) -> DataFrame:
    """The k best and k worst schools per year by mean score; ties by school code.

    Each school stands once in either list, so one window numbers both, and
    Spark drops all but k rows of a list in each task before the shuffle.
    """
    v = _avg(subject)
    lists = F.array(
        F.struct(F.lit("top").alias("list"), (-F.col("score")).alias("rank_by")),
        F.struct(F.lit("bottom").alias("list"), F.col("score").alias("rank_by")),
    )
    entries = (
        profile.where(F.col(v).isNotNull())
        .select("ano", "co_escola", "nome", F.col(v).alias("score"))
        .select("*", F.inline(lists))
    )
    order = Window.partitionBy("ano", "list").orderBy("rank_by", "co_escola")
    return (
        entries.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("ano", "list", "position", "co_escola", "nome", "score")
    )


def approx_score_quantiles(rows: DataFrame, subject: str = "mt", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per board and year from a mergeable quantile sketch.

    With the default accuracy each quantile's rank is within n/10000 of
    exact, using bounded memory per group however large the board.
    """
    score = F.col(_score(subject))
    return (
        rows.where(score.isNotNull())
        .groupBy("diretoria", "ano")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "diretoria",
            "ano",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def score_quantiles(freq: DataFrame, by: Sequence[str], probabilities: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Nearest-rank quantiles of scores per group, from a score frequency table.

    For each probability p the result is the smallest score whose
    cumulative count reaches ceil(p * n): an actual score of the group at
    rank ceil(p * n).  The frequencies are first summed per group and
    distinct score, so each group's window holds at most one row per
    score on the scale, whatever the number of candidates.
    """
    keys = list(by)
    per_score = freq.groupBy(*keys, "s").agg(F.sum("f").alias("f"))
    ordered = Window.partitionBy(*keys).orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_score.select(
        *keys,
        "s",
        F.sum("f").over(ordered).alias("cum"),
        F.sum("f").over(Window.partitionBy(*keys)).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(float(p)) * F.col("n")), F.col("s"))).alias(f"_q{i}")
        for i, p in enumerate(probabilities)
    ]
    return cum.groupBy(*keys).agg(F.max("n").cast("long").alias("n"), *picks)


def board_score_quantiles(freq: DataFrame) -> DataFrame:
    """Maths quartiles per board and year from (school, board, score) frequencies.

    The exact nearest-rank values, which satisfy any rank tolerance an
    approximate sketch would; use `approx_score_quantiles` to sketch rows.
    """
    q = score_quantiles(freq, ["diretoria", "ano"])
    return q.select(
        "diretoria", "ano", "n", F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3")
    )


def approx_distinct_candidates(exam: DataFrame) -> DataFrame:
    """Rows and distinct candidates per year and exam municipality.

    The count is exact: a two-phase aggregate removes repeated (group, id)
    pairs on each task and shuffles only those, keyed on the id as well, so
    no group lands whole on one task.
    """
    return exam.groupBy("ano", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("NU_INSCRICAO").alias("distinct_candidates")
    )


# ---------------------------------------------------------------------------
# Findings and priorities
# ---------------------------------------------------------------------------


def year_sigma(profile: DataFrame) -> DataFrame:
    """Per year y, the SD of the previous year's non-NULL school maths means."""
    return (
        profile.where(F.col("avg_mt").isNotNull())
        .groupBy("ano")
        .agg(F.stddev_samp("avg_mt").alias("sigma"))
        .select((F.col("ano") + 1).alias("ano"), "sigma")
    )


def maths_decline_low_infra(profile: DataFrame, low: int = 1, z: float = -0.8) -> DataFrame:
    """Low-infrastructure schools whose maths mean fell by at least |z| SDs on the year before."""
    prev = profile.where(F.col("avg_mt").isNotNull()).select(
        "co_escola", (F.col("ano") + 1).alias("ano"), F.col("avg_mt").alias("prev_avg_mt")
    )
    cur = profile.where((F.col("infra_index") <= low) & F.col("avg_mt").isNotNull()).select(
        "co_escola", "ano", "infra_index", "avg_mt"
    )
    change = F.try_divide(F.col("avg_mt") - F.col("prev_avg_mt"), F.col("sigma"))
    return (
        cur.join(prev, ["co_escola", "ano"])
        .join(year_sigma(profile), "ano")
        .where(F.col("sigma").isNotNull() & (F.col("sigma") > 0))
        .select("co_escola", "ano", "infra_index", "avg_mt", "prev_avg_mt", change.alias("change_sigma"))
        .where(F.col("change_sigma") <= z)
    )


def _gap(schools: DataFrame, condition: Column, name: str) -> DataFrame:
    _, mean_in, _ = _pooled("mt", condition)
    _, mean_out, _ = _pooled("mt", ~condition)
    return schools.groupBy("ano").agg((mean_in - mean_out).alias(name))


def automatic_insights(profile: DataFrame, schools: DataFrame, low: int = 1, z: float = -0.8) -> DataFrame:
    """Storytelling findings per year: maths falls at low-infrastructure schools and two gaps.

    The gaps compare candidate-level maths means, rolled up from `schools`.
    """
    years = profile.select("ano").distinct()
    with_prev = years.join(years.select((F.col("ano") + 1).alias("ano")), "ano")
    flagged = maths_decline_low_infra(profile, low, z).groupBy("ano").agg(
        F.sort_array(F.collect_list("co_escola")).alias("schools")
    )
    empty = F.array().cast("array<string>")
    decline = with_prev.join(flagged, "ano", "left").select(
        "ano",
        F.lit("low_infra_decline").alias("kind"),
        F.when(F.col("schools").isNull(), 0).otherwise(F.size("schools")).cast("double").alias("value"),
        F.coalesce("schools", empty).alias("schools"),
    )
    decline = decline.withColumn(
        "text",
        F.format_string(
            "%d low-infrastructure schools had a maths fall of at least %.1f standard deviations",
            F.col("value").cast("int"),
            F.lit(abs(z)),
        ),
    )
    gaps = (
        _gap(schools, F.col("infra_index") <= low, "low_infra_gap")
        .join(_gap(schools, F.col("has_lab") == 1, "lab_gap"), "ano", "full")
        .join(years, "ano", "right")
    )
    low_gap = gaps.select(
        "ano",
        F.lit("low_infra_gap").alias("kind"),
        F.col("low_infra_gap").alias("value"),
        empty.alias("schools"),
        F.when(
            F.col("low_infra_gap").isNotNull(),
            F.format_string("Low-infrastructure schools score %.1f points apart from the others in maths", F.col("low_infra_gap")),
        ).otherwise(F.lit("No maths gap can be computed for low-infrastructure schools")).alias("text"),
    )
    lab_gap = gaps.select(
        "ano",
        F.lit("lab_gap").alias("kind"),
        F.col("lab_gap").alias("value"),
        empty.alias("schools"),
        F.when(
            F.col("lab_gap").isNotNull(),
            F.format_string("Schools with a science laboratory score %.1f points apart in maths", F.col("lab_gap")),
        ).otherwise(F.lit("No laboratory gap can be computed")).alias("text"),
    )
    return decline.unionByName(low_gap).unionByName(lab_gap)


ACTIONS = ("laboratory", "connectivity", "teacher_training")


def prioritize_interventions(profile: DataFrame, ano: int | None = None, k: int = 5) -> DataFrame:
    """The k schools with the largest expected maths gain times candidates, each with one action.

    Gains are associations between facilities and school means, without
    costs, so this ranks opportunities rather than returns.  The ranking is
    a top-k: each task keeps its k best rows before the final merge.
    """
    base = profile.where(F.col("avg_mt").isNotNull() & F.col("count_inscritos").isNotNull())
    if ano is None:
        ano = profile.agg(F.max("ano")).first()[0]
    base = base.where(F.col("ano") == ano)
    gains = base.groupBy("ano").agg(
        (F.avg(F.when(F.col("has_lab") == 1, F.col("avg_mt"))) - F.avg(F.when(F.col("has_lab") == 0, F.col("avg_mt")))).alias("lab_gain"),
        (F.avg(F.when(F.col("has_internet") == 1, F.col("avg_mt"))) - F.avg(F.when(F.col("has_internet") == 0, F.col("avg_mt")))).alias("internet_gain"),
        F.avg("avg_mt").alias("mean_mt"),
    )
    options = F.array(
        F.struct(F.lit(0).alias("o"), F.lit(ACTIONS[0]).alias("action"), F.when(F.col("has_lab") == 0, F.col("lab_gain")).alias("gain")),
        F.struct(F.lit(1).alias("o"), F.lit(ACTIONS[1]).alias("action"), F.when(F.col("has_internet") == 0, F.col("internet_gain")).alias("gain")),
        F.struct(F.lit(2).alias("o"), F.lit(ACTIONS[2]).alias("action"), (F.col("mean_mt") - F.col("avg_mt")).alias("gain")),
    )
    positive = F.filter(options, lambda o: o["gain"].isNotNull() & (o["gain"] > 0))
    # Largest gain first; equal gains keep the listed order of the actions.
    best = F.get(
        F.array_sort(
            positive,
            lambda a, b: F.when(a["gain"] > b["gain"], -1)
            .when(a["gain"] < b["gain"], 1)
            .otherwise(a["o"] - b["o"]),
        ),
        0,
    )
    chosen = base.join(gains, "ano").select(
        "co_escola", "nome", "count_inscritos", best.alias("b")
    ).where(F.col("b").isNotNull())
    plan = chosen.select(
        "co_escola",
        "nome",
        F.col("b.action").alias("action"),
        F.col("b.gain").alias("gain_per_student"),
        "count_inscritos",
        (F.col("b.gain") * F.col("count_inscritos")).alias("priority"),
    )
    top = plan.orderBy(F.desc("priority"), F.asc("co_escola")).limit(k)
    w = Window.orderBy(F.desc("priority"), F.asc("co_escola"))
    return top.select(F.row_number().over(w).alias("position"), *plan.columns)


def kpi_cards(
    schools: DataFrame,
    ano: int,
    rede: str | None = None,
    diretoria: str | None = None,
) -> DataFrame:
    """The four headline cards for one year and filter, as one row.

    Every card is rolled up from the school rows of `ano` and `ano - 1`
    that match the filters in their own year.
    """
    s = schools.where(F.col("ano").isin(ano, ano - 1))
    if rede is not None:
        s = s.where(F.col("rede") == rede)
    if diretoria is not None:
        s = s.where(F.col("diretoria") == diretoria)
    _, mean_mt, _ = _pooled("mt")
    _, with_lab, _ = _pooled("mt", F.col("has_lab") == 1)
    _, without_lab, _ = _pooled("mt", F.col("has_lab") == 0)
    by_year = s.groupBy("ano").agg(
        mean_mt.alias("mean_mt"),
        (with_lab - without_lab).alias("lab_gap"),
        F.avg("socio_index").alias("mean_socio"),
        F.avg(F.when(F.col("n_mt") >= 2, F.sqrt("var_mt"))).alias("intra_sd"),
    )
    prev = by_year.select((F.col("ano") + 1).alias("ano"), F.col("mean_mt").alias("_prev"))
    target = schools.sparkSession.range(1).select(F.lit(ano).cast(schools.schema["ano"].dataType).alias("ano"))
    out = target.join(by_year, "ano", "left").join(prev, "ano", "left")
    return out.select(
        "ano",
        "mean_mt",
        (F.col("mean_mt") - F.col("_prev")).alias("delta_mt"),
        "lab_gap",
        "mean_socio",
        "intra_sd",
    )


SKETCH_SIZE = 1024
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def score_sketches(exam: DataFrame, census: DataFrame, subject: str = "mt", size: int = SKETCH_SIZE) -> DataFrame:
    """A mergeable quantile sketch of candidate scores per current school and year, with the school's attributes.

    Small enough to keep beside the mart: a sketch holds all scores of a small
    school and some thousand of a large one.  Exam rows are sketched before they
    meet the census.
    """
    score = F.col(_score(subject))
    rows = exam_rows(exam).where(score.isNotNull())
    sketches = rows.groupBy(*SCHOOL_KEY).agg(F.kll_sketch_agg_double(score, F.lit(size)).alias("scores"))
    return current_schools(census).join(sketches, SCHOOL_KEY)


def sketched_quartiles(sketches: DataFrame, group: Sequence[str]) -> DataFrame:
    """Number of scores and approximate quartiles of any selection of `score_sketches`, per group.

    Each quartile is one of the group's scores.  With the default size its rank
    is off by less than half a percent of the group, however many are merged.
    """
    merged = sketches.groupBy(*group).agg(F.kll_merge_agg_double("scores").alias("_all"))
    return merged.select(
        *group,
        F.kll_sketch_get_n_double("_all").alias("n"),
        *[F.kll_sketch_get_quantile_double("_all", F.lit(rank)).alias(name) for name, rank in QUARTILES.items()],
    )


# ---------------------------------------------------------------------------
# Bands and buckets
# ---------------------------------------------------------------------------

AGE_EDGES = (0, 17, 18, 19, 20, 25, 30)
SOCIO_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8)


def age_band_scores(exam_rows: DataFrame, edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """Candidates and mean scores per age band and year, over all exam rows."""
    band = band_start(F.col("idade"), [int(e) for e in edges]).cast("int")
    return exam_rows.groupBy("ano", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.avg(f"nota_{s}").alias(f"avg_{s}") for s in SUBJECTS],
    )


def socio_bucket_scores(profile: DataFrame, edges: Sequence[float] = SOCIO_EDGES) -> DataFrame:
    """Schools, candidates and unweighted means per socio-economic bucket and year."""
    bucket = band_start(F.col("socio_index"), [float(e) for e in edges]).cast("double")
    return profile.groupBy("ano", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum(F.coalesce("count_inscritos", F.lit(0))).cast("long").alias("candidates"),
        F.avg("avg_mt").alias("mean_avg_mt"),
        F.avg("infra_index").alias("mean_infra_index"),
    )


def board_year_summary(profile_with_sums: DataFrame) -> DataFrame:
    """Schools, candidates, facility coverage and candidate-level maths mean per board and year."""
    p = profile_with_sums
    return p.groupBy("diretoria", "ano").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count("count_inscritos").alias("schools_with_candidates"),
        F.coalesce(F.sum("count_inscritos"), F.lit(0)).cast("long").alias("candidates"),
        F.avg("has_lab").alias("lab_share"),
        F.avg("has_library").alias("library_share"),
        F.avg("has_internet").alias("internet_share"),
        F.avg("infra_index").alias("mean_infra_index"),
        F.try_divide(F.sum("sum_mt"), F.sum("n_mt")).alias("avg_mt"),
    )


def nota_media(cols: Sequence[str] = tuple(f"avg_{s}" for s in SUBJECTS)) -> Column:
    """Mean of the non-NULL subject means."""
    return mean_of_present([F.col(c) for c in cols])
