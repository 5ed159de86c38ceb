"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Vectors are rounded down to integers once and written with their apex
coordinates: a few numbers made from the distances to fixed pivot vectors.
The apexes of a vector and a centroid give a lower and an upper bound on their
distance, so most centroids drop out before any exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.shipping import ship_with_tasks
from boletim.sources.storage import run_folder

ship_with_tasks(__name__)

SCALE = 64
LARGEST = 1 << 27
PIVOTS = 8
PAIRS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Pivots:
    """Pivot vectors, the first at the origin of a simplex whose corners are `corners`."""

    vectors: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates: the place of each vector over the simplex, then its height above it."""
        distances = squared_distances(vectors, self.vectors).astype(np.float64)
        known = (self.corners**2).sum(axis=1) + distances[:, :1] - distances[:, 1:]
        place = np.linalg.solve(2 * self.corners, known.T).T if len(self.corners) else known
        height = np.sqrt(np.maximum(distances[:, 0] - (place**2).sum(axis=1), 0))
        return np.column_stack([place, height])


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two small integer tables."""
    return np.column_stack([((vectors - other) ** 2).sum(axis=1) for other in others])


def choose_pivots(candidates: np.ndarray, number: int = PIVOTS) -> Pivots:
    """Up to `number` of the candidates, each the one highest above the simplex of those before it."""
    pivots = Pivots(candidates[:1], np.zeros((0, 0)))
    while len(pivots.vectors) < min(number, len(candidates)):
        apexes = pivots.apexes(candidates)
        highest = int(apexes[:, -1].argmax())
        # a flat simplex would blow up rounding errors
        if apexes[highest, -1] <= 1e-3 * max(np.abs(apexes).max(), 1):
            break
        size = len(pivots.corners)
        corners = np.zeros((size + 1, size + 1))
        corners[:size, :size] = pivots.corners
        corners[size] = apexes[highest]
        pivots = Pivots(np.vstack([pivots.vectors, candidates[highest]]), corners)
    return pivots


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on a tie, and its squared distance."""
    tops = pivots.apexes(centroids)
    beside = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    low = beside + (apexes[:, None, -1] - tops[None, :, -1]) ** 2
    high = beside + (apexes[:, None, -1] + tops[None, :, -1]) ** 2
    # bounds carry rounding errors, far smaller than this margin
    margin = 1e-6 * (1 + (apexes**2).sum(axis=1) + (tops**2).sum(axis=1).max())
    row, centroid = np.nonzero(low <= (high.min(axis=1) + margin)[:, None])
    distance = np.empty(len(row), np.int64)
    for start in range(0, len(row), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        distance[part] = ((vectors[row[part]] - centroids[centroid[part]]) ** 2).sum(axis=1)
    order = np.lexsort((centroid, distance, row))
    first = order[np.flatnonzero(np.append(True, np.diff(row[order]) > 0)[: len(order)])]
    return centroid[first], distance[first]


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def whole_vectors(frame: DataFrame, key: str, vector: str, width: int) -> DataFrame:
    """`key` and the integers floor(SCALE * x) of every vector with `width` finite components; others are left out.

    Components beyond LARGEST fail the query: squared distances between such
    vectors may not fit into 64 bits.
    """
    usable = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    kept = frame.where(usable).select(F.col(key).alias("key"), scaled.alias("vector"))
    small = F.forall("vector", lambda x: x.between(-LARGEST, LARGEST))
    fail = F.raise_error(F.lit("a vector component is too large for exact distances")).cast("array<int>")
    return kept.select("key", F.when(small, F.col("vector").cast("array<int>")).otherwise(fail).alias("vector"))


def cluster(
    frame: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, centroids: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Assign every usable vector of `frame` to a centroid; one row each with its cluster and inertia.

    Centroids start as the vectors whose `seed:key` has the smallest SHA-256 and
    move `rounds` times to the rounded-down mean of their vectors; one without
    vectors stays.  With fewer usable vectors there are fewer centroids.  A
    vector equally near to several goes to the one with the smallest number.
    NULL vectors and those of another width, or with a component that is NULL
    or not finite, are left out.  Repeated rows each count.  Only the columns
    named in the result are returned.

    The rounded vectors are written once to the shared folder, and each round
    reads them from there.  A round sends one sum for each centroid and
    component to the Spark driver.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, "centroids")
    kept = whole_vectors(frame, key, vector, width)
    kind = kept.schema["key"].dataType.simpleString()
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    start = kept.orderBy(F.asc_nulls_last(by_hash), "vector").limit(centroids).collect()
    places = np.array([row["vector"] for row in start], np.int64).reshape(len(start), width)
    if not start:
        fields = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], f"`{key}` {kind}, {fields}")
    pivots = choose_pivots(places)

    def add_apexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = pivots.apexes(_matrix(batch.column(1), width, np.int64))
            offsets = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
            apex = pa.ListArray.from_arrays(offsets, apexes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, apex], names=["key", "vector", "apex"])

    kept.mapInArrow(add_apexes, f"key {kind}, vector array<int>, apex array<double>").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    def assigned(batch: pa.RecordBatch, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("vector"), width, np.int64)
        return whole, *nearest(whole, _matrix(batch.column("apex"), len(pivots.vectors), np.float64), now, pivots)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], now: np.ndarray = places) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(now), np.zeros(len(now), np.int64)
            for batch in batches:
                whole, cluster_of, _ = assigned(batch, now)
                np.add.at(sums, cluster_of, whole)
                counts += np.bincount(cluster_of, minlength=len(now))
            number, component = np.indices(now.shape).reshape(2, -1)
            columns = [number, component, sums.ravel(), np.repeat(counts, width)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["cluster", "component", "total", "n"])

        parts = vectors.select("vector", "apex").mapInArrow(add_up, "cluster long, component long, total long, n long")
        total = F.sum(F.col("total").cast("decimal(20,0)")).alias("total")
        places = places.copy()
        for row in parts.where("n > 0").groupBy("cluster", "component").agg(total, F.sum("n").alias("n")).collect():
            places[row["cluster"], row["component"]] = int(row["total"]) // row["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster_of, distance = assigned(batch, places)
            columns = [batch.column("key"), pa.array(cluster_of.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "cluster", "distance"])

    vectors.mapInArrow(assign, f"key {kind}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    found = spark.read.parquet(f"{folder}/assigned")
    digests = [(i, sha256(",".join(map(str, place)).encode()).hexdigest()) for i, place in enumerate(places.tolist())]
    # one row for each centroid
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    facts = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
