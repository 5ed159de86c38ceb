"""How far the vocabulary of each source is from that of the other sources of its language.

Each task counts terms with Arrow's compute functions and keeps its counts in
columns.  Counts of one term meet in one place, are written as a table, and
are compared shard by shard: a shard holds some terms of one language with
their counts in all of its sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import slices
from boletim.sources.storage import run_folder

ship_with_tasks(__name__)

# all ASCII characters but letters
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SMOOTHING = 5
WHOLE = 1_000_000_000
TOP_TERMS = 50
HELD_ROWS = 1 << 20
SHARD_ROWS = 500_000
CELLS_AT_ONCE = 1 << 20

GROUP = ["lang", "source"]


def _term_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term in each group of a batch with the columns lang, source and text.

    Every group also has a row for the empty term, with counts of 0.
    """
    groups = pa.table({name: pc.fill_null(batch.column(name), "") for name in GROUP})
    terms = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), BETWEEN_TERMS)
    coded = pc.dictionary_encode(terms.flatten())
    words = pa.table({"document": pc.list_parent_indices(terms), "code": coded.indices})
    in_document = words.group_by(["document", "code"], use_threads=False).aggregate([([], "count_all")])
    rows = groups.take(in_document["document"])
    found = pa.table(
        {
            **{name: rows[name] for name in GROUP},
            "term": coded.dictionary.take(in_document["code"].combine_chunks()),
            "n": in_document["count_all"],
            "documents": pa.array(np.ones(len(in_document), np.int64)),
        }
    )
    found = found.filter(pc.not_equal(found["term"], ""))
    nothing = pa.array(np.zeros(len(groups), np.int64))
    marks = groups.append_column("term", pa.array([""] * len(groups), found["term"].type))
    return pa.concat_tables([found, marks.append_column("n", nothing).append_column("documents", nothing)])


def _merged(tables: list[pa.Table]) -> pa.Table:
    by_term = pa.concat_tables(tables).group_by([*GROUP, "term"], use_threads=False)
    merged = by_term.aggregate([("n", "sum"), ("documents", "sum")])
    return merged.select([*GROUP, "term", "n_sum", "documents_sum"]).rename_columns([*GROUP, "term", "n", "documents"])


def count_terms(documents: DataFrame) -> DataFrame:
    """Partial counts of every term by language and source, several rows for one term included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for part in slices(batch, "text"):
                held.append(_merged([_term_counts(part)]))
                if sum(map(len, held)) > HELD_ROWS:
                    held = [_merged(held)]
                    # counts that hardly shrink any more make room for others
                    if len(held[0]) > HELD_ROWS // 2:
                        yield from held.pop().to_batches(max_chunksize=1 << 16)
        if held:
            yield from _merged(held).to_batches(max_chunksize=1 << 16)

    texts = documents.select(*[F.col(name).cast("string").alias(name) for name in ("lang", "source", "text")])
    return texts.mapInArrow(run, "lang string, source string, term string, n long, documents long")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exact in 64 bits.

    The division is done in two steps of decimal places, which leaves room for
    totals of up to 9 * 10^13 terms.
    """
    below = total + SMOOTHING * terms
    first, rest = np.divmod((counts + SMOOTHING) * 100_000, below)
    return 1 + first * 10_000 + rest * 10_000 // below


def _compare(shard: pa.Table, top: int) -> pa.Table:
    """The part of one shard in all distances between sources, and its leading terms of each source."""
    is_total = pc.equal(shard["term"], "")
    totals, rows = shard.filter(is_total).sort_by("source"), shard.filter(pc.invert(is_total))
    sources = totals["source"].combine_chunks()
    size = totals["n"].to_numpy()
    kept = int(totals["kept"][0].as_py())
    distance = np.zeros((len(sources), len(sources)), np.int64)
    found = []
    if len(rows):
        coded = rows["term"].combine_chunks().dictionary_encode()
        code, count = coded.indices.to_numpy(), rows["n"].to_numpy()
        source = pc.index_in(rows["source"], sources).to_numpy()
        order = np.argsort(code, kind="stable")
        code, count, source = code[order], count[order], source[order]
        step = max(1, CELLS_AT_ONCE // len(sources))
        for start in range(0, len(coded.dictionary), step):
            terms = coded.dictionary.slice(start, step)
            here = slice(*np.searchsorted(code, [start, start + len(terms)]))
            table = np.zeros((len(sources), len(terms)), np.int64)
            table[source[here], code[here] - start] = count[here]
            share = shares(table, size[:, None], kept)
            whole = shares(table.sum(axis=0), size.sum(), kept)
            for number in range(len(sources)):
                distance[number] += np.abs(share - share[number]).sum(axis=1)
                ahead = np.flatnonzero((table[number] > 0) & (share[number] > whole))
                if len(ahead):
                    value = (share[number] - whole)[ahead]
                    best = pa.table({"item": terms.take(pa.array(ahead)), "value": value})
                    best = best.take(pc.sort_indices(best, [("value", "descending"), ("item", "ascending")])[:top])
                    found.append(best.append_column("source", pa.array([sources[number].as_py()] * len(best), pa.string())))
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    pairs = pa.table({"source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": distance[one, other]})
    parts = [("pair", pairs), *(("term", table) for table in found)]
    return pa.concat_tables(
        [
            pa.table(
                {
                    "lang": pa.array([totals["lang"][0].as_py()] * len(table), pa.string()),
                    "source": table["source"],
                    "part": pa.array([part] * len(table), pa.string()),
                    "item": table["item"],
                    "value": table["value"],
                }
            )
            for part, table in parts
        ]
    )


def divergences(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    `documents` has the columns lang, source and text; NULL in any of them is
    read as an empty text, other columns are ignored, and repeated rows each
    count.  Terms are runs of letters and non-ASCII characters; only A-Z are
    lower-cased.  A language keeps the terms of at least `least` documents.
    Shares are smoothed and held as whole billionths, so results do not depend
    on the order of additions.

    Part `pair` has the summed difference of shares to every other source of
    the language, part `term` the `top` terms with a larger share in the source
    than in the language as a whole.  Ranks begin at 1 with the largest value;
    equal values go by the item.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "source_divergence") + "/counts"
    # one exchange serves both: all counts of a term in a language lie in one partition
    placed = count_terms(documents).repartition("lang", "term")
    counts = placed.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    everywhere = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = counts.withColumn("everywhere", everywhere).where((F.col("term") == "") | (F.col("everywhere") >= least))
    kept.select("lang", "source", "term", "n").write.parquet(path)
    counts = spark.read.parquet(path)

    shards = 1 + counts.count() // SHARD_ROWS
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    terms = counts.where(F.col("term") != "").groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    totals = totals.join(terms, "lang", "left").fillna(0, ["kept"])
    # each shard gets the totals of all sources of its language, under the empty term
    in_each = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    heads = totals.select(in_each.alias("shard"), "lang", "source", F.lit("").alias("term"), "n", "kept")
    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard")
    rows = counts.where(F.col("term") != "").select(shard, "lang", "source", "term", "n", F.lit(0).cast("long").alias("kept"))

    compared = heads.unionByName(rows).groupBy("lang", "shard").applyInArrow(
        lambda table: _compare(table, top), "lang string, source string, part string, item string, value long"
    )
    summed = compared.groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
