"""Tables behind the dashboard widgets: filters, search, series, maps, comparisons.

All of them are lazy DataFrame plans over the school-year profile, the
counting rows or the census, so a dashboard request composes into one
plan: read pruned partitions, scope by role, filter, then shape.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import (
    FACILITY_FLAGS,
    SCORE_COLUMNS,
    SUBJECTS,
    clean_score,
    facility_flag,
    fold_text,
    folded_facility_flag,
    mean_of_present,
)
from boletim.operators.marts import PROFILE_COLUMNS, SCHOOL_KEY, current_schools, profile_measures

FILTER_COLUMNS = (
    "co_escola",
    "ano",
    "nome",
    "rede",
    "diretoria",
    "codigo_municipio",
    "avg_mt",
    "avg_cn",
    "avg_ch",
    "avg_lc",
    "avg_redacao",
    "count_inscritos",
    "infra_index",
    "socio_index",
)


def _isin(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def dashboard_filter(
    schools: DataFrame,
    rows: DataFrame,
    anos: Sequence[int] | None = None,
    redes: Sequence[str] | None = None,
    diretorias: Sequence[str] | None = None,
    municipios: Sequence[str] | None = None,
    escolas: Sequence[str] | None = None,
    socio_range: tuple[float, float] | None = None,
    age_range: tuple[int, int] | None = None,
    measure: Callable[[DataFrame], DataFrame] = profile_measures,
) -> DataFrame:
    """Apply the sidebar filters to school-year rows.

    `schools` is the current census (see `current_schools`) and `rows` the
    exam rows (see `exam_rows`), or the sums of a published table (see
    `age_sums`) with the `measure` that belongs to them.  Filters combine with AND; a NULL never
    passes a set filter.  With an age range the measures are recomputed
    from the candidates in that range only, and the socio range then
    applies to the recomputed index.
    """
    s = _isin(schools, "ano", anos)
    s = _isin(s, "rede", redes)
    s = _isin(s, "diretoria", diretorias)
    s = _isin(s, "codigo_municipio", municipios)
    s = _isin(s, "co_escola", escolas)
    r = _isin(rows, "ano", anos)
    if age_range is not None:
        r = r.where(F.col("idade").between(int(age_range[0]), int(age_range[1])))
    out = s.join(measure(r), SCHOOL_KEY, "left").select(*PROFILE_COLUMNS)
    if socio_range is not None:
        out = out.where(F.col("socio_index").between(float(socio_range[0]), float(socio_range[1])))
    return out.select(*FILTER_COLUMNS)


def cross_filter(profile: DataFrame, selection: DataFrame | Sequence[str], anos: Sequence[int] | None = None) -> DataFrame:
    """Profile rows of the schools selected in another view.

    The selection is a list of codes or a one-column DataFrame of codes; a
    semi join keeps each profile row once however often a code repeats.
    """
    if not isinstance(selection, DataFrame):
        codes = [str(c) for c in dict.fromkeys(selection)]
        if not codes:
            return profile.where(F.lit(False)).select(*_CROSS_COLUMNS)
        out = profile.where(F.col("co_escola").isin(codes))
    else:
        sel = selection.select(F.col(selection.columns[0]).cast("string").alias("co_escola"))
        out = profile.join(sel, "co_escola", "left_semi")
    out = _isin(out, "ano", anos)
    return out.select(*_CROSS_COLUMNS)


_CROSS_COLUMNS = ("co_escola", "ano", "nome", "avg_mt", "count_inscritos", "infra_index", "socio_index")


def searchable_entities(census: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every school by its latest name, every municipality and board, with the folded name `folded`."""
    school_names = census.groupBy("CO_ENTIDADE").agg(
        F.max(F.struct("ano", "updated_at", F.trim("NO_ENTIDADE").alias("name"))).alias("_r")
    ).select(F.lit("escola").alias("entity_type"), F.col("CO_ENTIDADE").alias("code"), F.col("_r.name").alias("name"))
    munis = municipalities.select(
        F.lit("municipio").alias("entity_type"), F.col("CO_MUNICIPIO").alias("code"), F.col("NO_MUNICIPIO").alias("name")
    )
    boards = municipalities.select(
        F.lit("diretoria").alias("entity_type"), F.col("DIRETORIA").alias("code"), F.col("DIRETORIA").alias("name")
    ).distinct()
    return school_names.unionByName(munis).unionByName(boards).withColumn("folded", fold_text("name"))


def first_matches(entities: DataFrame, text: str, k: int) -> DataFrame:
    """The first k entities of each type whose folded name holds the folded text, or whose school code equals it."""
    needle = fold_text(F.lit(text))
    match = F.coalesce(F.col("folded").contains(needle), F.lit(False)) | (
        (F.col("entity_type") == "escola") & (F.col("code") == needle)
    )
    w = Window.partitionBy("entity_type").orderBy(F.asc_nulls_last("folded"), F.asc("code"))
    ranked = entities.where(match).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("entity_type", "code", "name", "rank")


def search_entities(census: DataFrame, municipalities: DataFrame, text: str, k: int = 10) -> DataFrame:
    """Schools by name or code, municipalities and boards by name, ignoring case and accents.

    Names are folded with `fold_text` on both sides.  Each entity type keeps
    its first k matches by folded name, then code.
    """
    return first_matches(searchable_entities(census, municipalities), text, k)


def school_aggregates(
    profile: DataFrame,
    ano: int,
    municipio: str,
    rede: str | None = None,
) -> DataFrame:
    """The aggregates endpoint: one year, one municipality, optionally one network.

    Pseudonymised ids do not make a school with one candidate anonymous:
    its means are that candidate's scores.
    """
    out = profile.where((F.col("ano") == ano) & (F.col("codigo_municipio") == str(municipio)))
    if rede is not None:
        out = out.where(F.col("rede") == rede)
    return out.select(
        "co_escola",
        "nome",
        "codigo_municipio",
        *[f"avg_{s}" for s in SUBJECTS],
        "infra_index",
        "socio_index",
        "count_inscritos",
    )


def school_time_series(profile: DataFrame, co_escola: str, ano: int) -> DataFrame:
    """One school's measures by year up to `ano`, with the mean of its subject means."""
    return (
        profile.where((F.col("co_escola") == str(co_escola)) & (F.col("ano") <= ano))
        .select(
            "ano",
            *[f"avg_{s}" for s in SUBJECTS],
            mean_of_present([F.col(f"avg_{s}") for s in SUBJECTS]).alias("nota_media"),
            "count_inscritos",
            "infra_index",
            "socio_index",
        )
    )


def scores_long(df: DataFrame, ids: Sequence[str], prefix: str = "nota_") -> DataFrame:
    """One row per input row and subject: ids, subject, score (NULL scores kept)."""
    return df.unpivot(list(ids), [f"{prefix}{s}" for s in SUBJECTS], "subject", "score").withColumn(
        "subject", F.regexp_replace("subject", f"^{prefix}", "")
    )


def scores_by_subject(exam: DataFrame) -> DataFrame:
    """Each exam row as five (subject, clean score) rows for the subject toggle."""
    typed = exam.select(
        "NU_INSCRICAO", "ano", "CO_ESCOLA", *[clean_score(raw).alias(f"nota_{s}") for s, raw in SCORE_COLUMNS.items()]
    )
    return scores_long(typed, ["NU_INSCRICAO", "ano", "CO_ESCOLA"])


def student_distribution(rows: DataFrame, co_escola: str, ano: int, width: float = 50.0) -> DataFrame:
    """One school's score counts per subject and bin, without candidate ids."""
    one = rows.where((F.col("co_escola") == str(co_escola)) & (F.col("ano") == ano))
    long = scores_long(one.select(*[f"nota_{s}" for s in SUBJECTS]), []).where(F.col("score").isNotNull())
    w = F.lit(float(width))
    return long.groupBy("subject", (F.floor(F.col("score") / w) * w).cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("students")
    )


def map_features(schools: DataFrame, municipalities: DataFrame, ano: int) -> DataFrame:
    """One GeoJSON Feature per municipality with its mean maths score and candidate count.

    Candidate-level means are rolled up from the school rows of the year
    (`marts.school_stats`).  The geometry text is embedded as given, so
    coordinates keep their exact digits; municipalities without data keep
    NULL scores and 0 candidates.
    """
    stats = (
        schools.where(F.col("ano") == ano)
        .groupBy("codigo_municipio")
        .agg(
            F.sum("count_inscritos").alias("_n"),
            *[F.try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(f"_{s}") for s in SUBJECTS],
        )
    )
    base = municipalities.select(
        F.col("CO_MUNICIPIO").alias("codigo_municipio"), F.col("NO_MUNICIPIO").alias("nome"), "geometry"
    )
    joined = base.join(stats, "codigo_municipio", "left").select(
        "codigo_municipio",
        "nome",
        F.coalesce("_n", F.lit(0)).cast("long").alias("count_inscritos"),
        F.col("_mt").alias("avg_mt"),
        mean_of_present([F.col(f"_{s}") for s in SUBJECTS]).alias("nota_media"),
        "geometry",
    )
    props = F.to_json(
        F.struct("codigo_municipio", "nome", "nota_media", "count_inscritos"),
        {"ignoreNullFields": "false"},
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(F.col("geometry"), F.lit("null")),
        F.lit(',"properties":'),
        props,
        F.lit("}"),
    )
    return joined.select("codigo_municipio", "nome", "count_inscritos", "avg_mt", "nota_media", feature.alias("feature"))


COMPARE_METRICS = (
    "avg_mt",
    "avg_cn",
    "avg_ch",
    "avg_lc",
    "avg_redacao",
    "count_inscritos",
    "infra_index",
    "socio_index",
)


def compare_schools(profile: DataFrame, schools: Sequence[str]) -> DataFrame:
    """Up to three schools side by side: a row per year and metric, a column per school."""
    codes = [str(s) for s in schools]
    if not 1 <= len(codes) <= 3 or len(set(codes)) != len(codes):
        raise ValueError("compare one to three distinct schools")
    slot = F.create_map(*[x for i, c in enumerate(codes) for x in (F.lit(c), F.lit(i + 1))])
    chosen = profile.where(F.col("co_escola").isin(codes)).select(
        "ano",
        F.element_at(slot, F.col("co_escola")).alias("slot"),
        *[F.col(m).cast("double").alias(m) for m in COMPARE_METRICS],
    )
    long = chosen.unpivot(["ano", "slot"], list(COMPARE_METRICS), "metric", "value")
    return long.groupBy("ano", "metric").agg(
        *[F.max(F.when(F.col("slot") == i, F.col("value"))).alias(f"school_{i}") for i in (1, 2, 3)]
    )


def school_facility_changes(census: DataFrame) -> DataFrame:
    """Facility gains and losses of each school between consecutive census years."""
    cur = current_schools(census).select("co_escola", "ano", "has_lab", "has_library", "has_internet")
    w = Window.partitionBy("co_escola").orderBy("ano")
    names = {"has_lab": "lab", "has_library": "library", "has_internet": "internet"}
    prev = cur.select(
        "co_escola",
        "ano",
        F.lag("ano").over(w).alias("_prev_ano"),
        *[F.struct(F.lit(names[f]).alias("facility"), F.lag(f).over(w).alias("before"), F.col(f).alias("after")).alias(f) for f in names],
    )
    long = prev.where(F.col("_prev_ano") == F.col("ano") - 1).select(
        "co_escola", "ano", F.explode(F.array(*names)).alias("c")
    )
    return long.select(
        "co_escola",
        "ano",
        F.col("c.facility").alias("facility"),
        F.col("c.before").cast("int").alias("before"),
        F.col("c.after").cast("int").alias("after"),
    ).where(F.col("before") != F.col("after")).withColumn(
        "change", F.when(F.col("after") == 1, "gained").otherwise("lost")
    )


def flag_token_profile(census: DataFrame) -> DataFrame:
    """Raw facility values with their row counts and how the strict and lenient rules read them."""
    long = census.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in FACILITY_FLAGS])
        ).alias("v")
    ).select("v.*")
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "column_name",
        "raw_value",
        "rows",
        facility_flag("raw_value").alias("flag"),
        folded_facility_flag("raw_value").alias("folded_flag"),
    )


__all__ = [
    "compare_schools",
    "cross_filter",
    "dashboard_filter",
    "flag_token_profile",
    "map_features",
    "school_aggregates",
    "school_facility_changes",
    "school_time_series",
    "scores_by_subject",
    "scores_long",
    "search_entities",
    "student_distribution",
]
