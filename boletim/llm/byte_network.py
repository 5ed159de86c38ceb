"""A quality classifier that reads raw bytes: a small convolutional network in numpy.

A document is cut into overlapping chunks that cover all of it.  Learned
filters slide over the bytes of each chunk, the strongest answer of each
filter is kept (max-pooling), and the means over all chunks are combined
into one probability.  Filters, byte embedding and output weights are
fitted by gradient descent on chunks from a bounded sample of labelled rows.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct, first_by_hash
from boletim.llm.linear import sigmoid

ship_with_tasks(__name__)

WINDOW = 8
STEP = 4
CHUNK = 1024
FILTERS = 48
EMBEDDING = 12
BLOCK_CHUNKS = 512


@dataclass
class ByteNetwork:
    """`embedding` (bytes x size), `filters` (window x size x filters), and the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def tables(self) -> np.ndarray:
        """What each byte at each place of the window adds to each filter."""
        return np.einsum("be,wef->wbf", self.embedding, self.filters).astype(np.float32)


def chunks_of(text: bytes) -> np.ndarray:
    """Rows of CHUNK bytes that overlap by one window; the last is filled up with zero bytes."""
    step = CHUNK - WINDOW + STEP
    count = max(1, -(-(len(text) - WINDOW + STEP) // step))
    padded = np.zeros((count - 1) * step + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def _responses(chunks: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Answers of all filters at every STEP-th byte: chunks x places x filters."""
    places = (CHUNK - WINDOW) // STEP + 1
    total = np.zeros((len(chunks), places, tables.shape[2]), np.float32)
    for at in range(WINDOW):
        total += tables[at][chunks[:, at : at + places * STEP : STEP]]
    return total


def pooled(chunks: np.ndarray, network: ByteNetwork, tables: np.ndarray) -> np.ndarray:
    """The strongest answer of each filter in each chunk."""
    parts = [
        _responses(chunks[start : start + 16], tables).max(axis=1) for start in range(0, len(chunks), 16)
    ]
    return np.maximum(np.concatenate(parts) + network.offsets, 0)


def train(chunks: np.ndarray, labels: np.ndarray, epochs: int = 9, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled chunks with Adam; both labels weigh the same."""
    draw = np.random.default_rng(seed)
    network = [
        draw.normal(0, 0.5, (256, EMBEDDING)),
        draw.normal(0, 1 / np.sqrt(WINDOW * EMBEDDING), (WINDOW, EMBEDDING, FILTERS)),
        np.zeros(FILTERS),
        draw.normal(0, 0.1, FILTERS),
        np.zeros(1),
    ]
    first, second = [np.zeros_like(p) for p in network], [np.zeros_like(p) for p in network]
    good = labels.mean()
    share = np.where(labels > 0, 0.5 / max(good, 1e-6), 0.5 / max(1 - good, 1e-6))
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(chunks))
        for start in range(0, len(order), 32):
            rows = order[start : start + 32]
            embedding, filters, offsets, weights, bias = network
            tables = np.einsum("be,wef->wbf", embedding, filters).astype(np.float32)
            answers = _responses(chunks[rows], tables)
            place = answers.argmax(axis=1)
            top = np.take_along_axis(answers, place[:, None], axis=1)[:, 0] + offsets
            hidden = np.maximum(top, 0)
            likely = sigmoid(hidden @ weights + bias)
            error = (likely - labels[rows]) * share[rows] / len(rows)
            back = error[:, None] * weights * (top > 0)
            moved = np.zeros((WINDOW, 256, FILTERS))
            for at in range(WINDOW):
                seen = np.take_along_axis(chunks[rows], place * STEP + at, axis=1)
                np.add.at(moved[at], (seen, np.arange(FILTERS)), back)
            slopes = [
                np.einsum("wbf,wef->be", moved, filters),
                np.einsum("be,wbf->wef", embedding, moved),
                back.sum(axis=0),
                hidden.T @ error + 1e-4 * weights,
                error.sum(keepdims=True),
            ]
            step += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.0005
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                network[i] = network[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    embedding, filters, offsets, weights, bias = (p.astype(np.float32) for p in network)
    return ByteNetwork(embedding, filters, offsets, weights, float(bias[0]))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 2000, chunks_per_row: int = 4) -> ByteNetwork | None:
    """Fit on documents (doc_id, text) and labels (doc_id, quality), at most `sample_rows` of them.

    Each sampled row gives up to `chunks_per_row` chunks, drawn from its whole
    text by the text's checksum.  None is returned if the sample lacks one of the two labels.
    """
    agreed = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
    )
    # as many rows of either label as there are, up to half of the bound
    halves = [first_by_hash(agreed.where(F.col("quality") == q), "doc_id", sample_rows // 2) for q in (0, 1)]
    chosen = F.broadcast(halves[0].unionAll(halves[1]).select("doc_id", "quality"))
    sample = documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")

    def start():
        def cut(text: str) -> dict:
            rows = chunks_of(text.encode("utf-8", "replace"))
            if len(rows) > chunks_per_row:
                draw = np.random.default_rng(zlib.crc32(rows.tobytes()))
                rows = rows[np.sort(draw.choice(len(rows), chunks_per_row, replace=False))]
            return {"chunks": rows.tobytes()}

        return lambda texts: [cut(text) for text in texts]

    found = add_struct(sample, "text", "x", StructType.fromDDL("chunks binary"), start)
    found = found.select("doc_id", "quality", "x.chunks").toPandas().sort_values(["doc_id", "chunks"])
    if found["quality"].nunique() < 2:
        return None
    rows = [np.frombuffer(c, np.uint8).reshape(-1, CHUNK) for c in found["chunks"]]
    answers = np.repeat(found["quality"].to_numpy(np.float64), [len(r) for r in rows])
    return train(np.concatenate(rows), answers)


def score(documents: DataFrame, network: ByteNetwork | None, output: str = "quality") -> DataFrame:
    """`documents` with a struct `output` of one probability that the text is of good quality.

    The whole text is read, in bounded blocks of chunks.  NULL counts as
    empty; an empty text gets the score of an empty chunk.  Without a network
    every score is 0.5.
    """

    def start():
        tables = None if network is None else network.tables()

        def probability(text: str) -> dict:
            if network is None:
                return {"score": 0.5}
            chunks = chunks_of(text.encode("utf-8", "replace"))
            total = np.zeros(FILTERS)
            for begin in range(0, len(chunks), BLOCK_CHUNKS):
                total += pooled(chunks[begin : begin + BLOCK_CHUNKS], network, tables).sum(axis=0, dtype=np.float64)
            return {"score": float(sigmoid(total / len(chunks) @ network.weights + network.bias))}

        return lambda texts: [probability(text) for text in texts]

    return add_struct(documents, "text", output, StructType.fromDDL("score double"), start)
