import math
import random
from hashlib import sha256

import numpy as np
import pytest

from boletim.llm import centroids


def plain_clusters(rows, width, number, rounds, seed):
    """The same clusters with Python's whole numbers and all distances."""
    kept = [(key, [math.floor(64 * x) for x in vector]) for key, vector in rows if usable(vector, width)]
    by_hash = sorted(kept, key=lambda row: (sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    places = [vector for _, vector in by_hash[:number]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, place)), i) for i, place in enumerate(places))

    for _ in range(rounds):
        groups = {}
        for _, vector in kept:
            groups.setdefault(nearest(vector)[1], []).append(vector)
        places = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else place for i, place in enumerate(places)]
    found = [(key, *nearest(vector)[::-1]) for key, vector in kept]
    inertia = {i: sum(d for _, c, d in found if c == i) for i in range(number)}
    digests = [sha256(",".join(map(str, place)).encode()).hexdigest() for place in places]
    return sorted((key, c, d, inertia[c], sum(inertia.values()), digests[c]) for key, c, d in found)


def usable(vector, width):
    return vector is not None and len(vector) == width and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize(("width", "number", "spread"), [(4, 5, 0.05), (4, 5, 3.0), (16, 9, 0.3), (1, 3, 1.0)])
def test_clusters_equal_all_distances(spark, width, number, spread):
    draw = random.Random(width)
    rows = [(i, [draw.gauss(i % 3, spread) for _ in range(width)]) for i in range(500)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    rows += [(2000, None), (2001, []), (2002, [0.1] * (width + 1)), (2003, [None] * width), (2004, [math.nan] * width), (2005, [math.inf] * width)]
    frame = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(6)
    got = centroids.cluster(frame, width=width, centroids=number, rounds=3, seed=1).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows, width, number, 3, 1)


def test_few_equal_or_no_vectors(spark):
    frame = spark.createDataFrame([(i, [0.5, -0.5]) for i in range(3)], "vec_id int, embedding array<float>")
    assert sorted(map(tuple, centroids.cluster(frame, width=2).collect())) == plain_clusters([(i, [0.5, -0.5]) for i in range(3)], 2, 16, 3, 1)
    empty = centroids.cluster(frame.where("false"), width=2)
    assert empty.count() == 0 and empty.columns == centroids.cluster(frame, width=2).columns


def test_too_large_components_fail(spark):
    frame = spark.createDataFrame([(1, [1e30])], "vec_id int, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(frame, width=1).collect()


def test_bounds_hold_around_true_distances():
    draw = np.random.default_rng(4)
    vectors = draw.integers(-50, 50, (300, 12))
    pivots = centroids.choose_pivots(vectors[:20], 6)
    apexes = pivots.apexes(vectors)
    assert apexes.shape == (300, 6)
    true = centroids.squared_distances(vectors, vectors[:40])
    beside = ((apexes[:, None, :-1] - apexes[None, :40, :-1]) ** 2).sum(axis=2)
    low = beside + (apexes[:, None, -1] - apexes[None, :40, -1]) ** 2
    high = beside + (apexes[:, None, -1] + apexes[None, :40, -1]) ** 2
    assert (low <= true + 1e-6).all() and (true <= high + 1e-6).all()
