"""Near-duplicate documents by SimHash, with vantage-point trees for exact search.

A document's fingerprint has 64 bits, each decided by a majority of the hashes
of its word shingles.  Distinct fingerprints are dealt to the leaves of a
vantage-point tree by their Hamming distance to its vantage points.  A
fingerprint is also looked up in other leaves that the triangle inequality
cannot rule out, so that one of each pair within the distance meets the other.  A leaf reports a
star for each group of linked fingerprints, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct
from boletim.llm.components import connected_components
from boletim.sources.storage import run_folder

ship_with_tasks(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
LEAF_ROWS = 32_768
SAMPLE_ROWS, LEAF_SAMPLE = 4_096, 16  # fingerprints that the tree is grown from, at least: in all, and for each leaf
BLOCK = 65_536


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the XXH64 hashes of all word shingles; 0 for a text without words."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(words) - shingle_words + 1)
    first, last = starts[:count].tolist(), ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    sums = np.zeros(64, np.int64)
    for begin in range(0, count, BLOCK):
        own = zip(first[begin : begin + BLOCK], last[begin : begin + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in own], "<u8")
        sums += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each row; NULL texts have no words."""

    def start():
        return lambda texts: [{"f": int(np.uint64(fingerprint(t, shingle_words)).view(np.int64))} for t in texts]

    found = add_struct(documents.select("doc_id", "text"), "text", "x", StructType.fromDDL("f long"), start)
    return found.select("doc_id", F.col("x.f").alias("fingerprint"))


@dataclass(frozen=True)
class Node:
    """Fingerprints within `radius` of the vantage point go to `near`, others to `far`; leaves are numbers."""

    point: int
    radius: int
    near: Node | int
    far: Node | int


def plant(sample: np.ndarray, leaf_rows: int) -> Node | int:
    """A vantage-point tree over a sample of distinct fingerprints, at most `leaf_rows` of them in each leaf."""
    leaves = 0

    def grow(own: np.ndarray) -> Node | int:
        nonlocal leaves
        if len(own) > leaf_rows:
            # of a few candidates the point whose distances spread most prunes best
            spread = [np.bitwise_count(own ^ point).astype(int).std() for point in own[:16]]
            point = own[int(np.argmax(spread))]
            distance = np.bitwise_count(own ^ point)
            radius = min(int(np.median(distance)), int(distance.max()) - 1)
            near = distance <= radius
            return Node(int(point), radius, grow(own[near]), grow(own[~near]))
        leaves += 1
        return leaves - 1

    return grow(sample)


def route(tree: Node | int, own: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, row numbers, whether the leaf is their home): of each pair within reach, one comes to the other's home."""
    stack = [(tree, np.arange(len(own)), np.ones(len(own), bool))]
    while stack:
        node, rows, home = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, home
            continue
        distance = np.bitwise_count(own[rows] ^ np.uint64(node.point)).astype(int)
        near = distance <= node.radius
        # a pair that the sphere parts is found from its inner side, so those at home outside need not look in
        for side, inside, may in (
            (node.near, near, near | ~home & (distance - reach <= node.radius)),
            (node.far, ~near, ~near | (distance + reach > node.radius)),
        ):
            stack.append((side, rows[may], home[may] & inside[may]))


def link_leaf(own: np.ndarray, home: np.ndarray, names: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars (name, smallest name) of all groups that links within `reach` join in one leaf."""
    inside = np.flatnonzero(home)
    linked = np.zeros(len(own), bool)
    rows = max(1, (1 << 21) // max(1, len(inside)))
    for start in range(0, len(own), rows):
        close = np.bitwise_count(own[start : start + rows, None] ^ own[inside]) <= reach
        # a fingerprint at home meets itself once
        linked[start : start + rows] |= close.sum(axis=1) > home[start : start + rows]
        linked[inside[close.sum(axis=0) > 1]] = True
        outside = ~home[start : start + rows]
        linked[inside[close[outside].any(axis=0)]] = True
    left = np.flatnonzero(linked)
    left = left[np.argsort(names[left], kind="stable")]
    members, roots = [], []
    while len(left):
        root, front, left = names[left[0]], left[:1], left[1:]
        while len(front) and len(left):
            found = np.zeros(len(left), bool)
            rows = max(1, (1 << 21) // len(left))
            for start in range(0, len(front), rows):
                found |= (np.bitwise_count(own[front[start : start + rows], None] ^ own[left]) <= reach).any(axis=0)
            front, left = left[found], left[~found]
            members.append(names[front])
            roots.append(np.full(len(front), root))
    return (np.concatenate(members), np.concatenate(roots)) if members else (names[:0], names[:0])


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents whose fingerprints are linked, directly or not.

    The component is the smallest doc_id of the group.  Fingerprints link if
    they differ in at most `max_distance` bits.  Texts without words (NULL,
    empty) have fingerprint 0 and link like any other.  Repeated rows appear
    as often as given; a NULL doc_id never names a component, unless the
    group has no other.  The fingerprint is given as 16 hexadecimal digits.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(documents, shingle_words).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("name")).where("name is not null")
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    count = distinct.count()
    tree: Node | int = 0
    if count > LEAF_ROWS:
        # the sample grows with the number of leaves, so leaves keep their size
        for_leaf = min(LEAF_ROWS, max(LEAF_SAMPLE, SAMPLE_ROWS * LEAF_ROWS // count))
        chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(LEAF_ROWS // for_leaf)) == 0
        values = np.sort(distinct.where(chosen).select("fingerprint").toArrow().column(0).to_numpy()).view(np.uint64)
        tree = plant(np.random.default_rng(3).permutation(values), for_leaf)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, names = (batch.column(i).to_numpy() for i in range(2))
            for leaf, own, home in route(tree, values.view(np.uint64), max_distance):
                columns = [np.full(len(own), leaf, np.int32), values[own], names[own], home]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["leaf", "f", "name", "home"])

    def link(leaf: pd.DataFrame) -> pd.DataFrame:
        own = leaf["f"].to_numpy().view(np.uint64)
        a, b = link_leaf(own, leaf["home"].to_numpy(), leaf["name"].to_numpy(), max_distance)
        return pd.DataFrame({"a": a, "b": b})

    dealt = distinct.select("fingerprint", F.col("name").cast("long")).mapInArrow(deal, "leaf int, f long, name long, home boolean")
    groups = connected_components(dealt.groupBy("leaf").applyInPandas(link, "a long, b long"))
    named = distinct.join(groups, F.col("name") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id")
    )
    return rows.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group; rows that repeat a doc_id go too.

    Rows without a doc_id cannot be told apart and stay.
    """
    others = groups.where("doc_id != component_id").select("doc_id")
    again = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = documents.join(others, "doc_id", "left_anti")
    single = kept.join(again, "doc_id", "left_anti")
    return single.unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(documents.columns)
