"""Upserting releases and corrections into keyed tables.

A merge must give the same result whatever the batches, their order, or
a batch applied twice.  So the target keeps, beside each key's current
row, the set of versions it has seen (distinct census rows, or delivery
file names); merging is then a union followed by a per-key aggregate
that picks the latest row and unions the sets.  Sets per key are small
(a few releases), and the aggregate combines partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CENSUS_KEY = ("CO_ENTIDADE", "ano")
CENSUS_ORDER = ("updated_at", "LABORATORIO_CIENCIAS", "BIBLIOTECA", "INTERNET")
EXAM_KEY = ("NU_INSCRICAO", "ano")
EXAM_ORDER = ("ingested_at", "source_file")


def _as_state(batch: DataFrame, key, order, versions: F.Column) -> DataFrame:
    rest = [c for c in batch.columns if c not in key and c not in order]
    return batch.select(
        *key, F.struct(*order, *rest).alias("_row"), F.array(versions).alias("_versions")
    )


def _merge(state: DataFrame, key) -> DataFrame:
    return state.groupBy(*key).agg(
        F.max("_row").alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_versions")))).alias("_versions"),
    )


def census_state(batch: DataFrame) -> DataFrame:
    """A census batch in the merge-state shape."""
    cols = [F.col(c) for c in batch.columns]
    return _as_state(batch, CENSUS_KEY, CENSUS_ORDER, F.struct(*cols))


def merge_census_releases(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of census releases into the merge state (None for an empty target)."""
    incoming = census_state(batch)
    union = incoming if target is None else target.unionByName(incoming)
    return _merge(union, CENSUS_KEY)


def census_dimension(state: DataFrame, columns) -> DataFrame:
    """Current school-year rows with `release_count`, the number of distinct releases seen."""
    return state.select(*CENSUS_KEY, "_row.*", F.size("_versions").cast("long").alias("release_count")).select(
        *columns, "release_count"
    )


def exam_state(batch: DataFrame) -> DataFrame:
    """An exam batch in the merge-state shape."""
    return _as_state(batch, EXAM_KEY, EXAM_ORDER, F.col("source_file"))


def merge_exam_corrections(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of exam deliveries into the merge state (None for an empty target).

    Few candidates are delivered more than once, so rows are brought together by
    key as they come: combining them before the shuffle would sort them all on
    disk and save next to nothing.
    """
    incoming = exam_state(batch if target is not None else batch.repartition(*EXAM_KEY))
    union = incoming if target is None else target.unionByName(incoming).repartition(*EXAM_KEY)
    return _merge(union, EXAM_KEY)


def exam_current(state: DataFrame, columns) -> DataFrame:
    """Per candidate-year, the row of the latest load and `delivery_count`, distinct files seen."""
    return state.select(*EXAM_KEY, "_row.*", F.size("_versions").cast("long").alias("delivery_count")).select(
        *columns, "delivery_count"
    )
