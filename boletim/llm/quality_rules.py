"""Quality rules: measured limits on a text, then a trained n-gram classifier.

The classifier is a logistic regression over hashed word and character
n-grams.  It is fitted on a bounded sample of labelled rows and calibrated
to probabilities on rows that it was not fitted on.  A document is kept if
it passes the measured limits and its probability reaches a fixed threshold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct, first_by_hash
from boletim.llm.linear import WIDTH, character_vector, fit_calibration, fit_linear, sigmoid, word_vector

ship_with_tasks(__name__)

SYMBOLS = b"#*$%&|<>"
CHARACTER_GRAMS = (2, 3)
WORD_GRAMS = (1, 2)
FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, quality double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; `sample_rows` bounds the labelled rows that the classifier is fitted on."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5
    sample_rows: int = 2000


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-grams, and the slope and intercept that make probabilities of their sums."""

    weights: np.ndarray
    slope: float
    intercept: float


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen: set = set()
    twice: set = set()
    if len(set(windows)) == len(windows):
        return 0
    for window in windows:
        (twice if window in seen else seen).add(window)
    starts = np.fromiter((window in twice for window in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(starts)] |= starts
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _vector(text: str, words: list[bytes]) -> np.ndarray:
    return np.concatenate([character_vector(text, CHARACTER_GRAMS), word_vector(words, WORD_GRAMS)])


def _unpacked(vectors: Iterable[bytes]) -> np.ndarray:
    """The rows of compressed vectors, which take little memory until they are needed."""
    vectors = list(vectors)
    rows = np.empty((len(vectors), WIDTH * (len(CHARACTER_GRAMS) + len(WORD_GRAMS))), np.float32)
    for row, vector in zip(rows, vectors, strict=True):
        row[:] = np.frombuffer(zlib.decompress(vector), np.float16)
    return rows


def fit(documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> QualityModel | None:
    """Fit and calibrate the classifier on documents (doc_id, text) and labels (doc_id, quality).

    Rows without a text, id or label teach nothing, nor do ids whose labels
    disagree.  A rare label gives all its rows, up to half of the sample; the
    calibration allows for the share of each label that was drawn.  None is
    returned if the sample lacks one of the two labels.
    """
    agreed = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
        .drop("highest")
    )
    counts = {row["quality"]: row["count"] for row in agreed.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    drawn = {q: min(counts[q], max(rules.sample_rows // 2, rules.sample_rows - counts[1 - q])) for q in (0, 1)}
    parts = [first_by_hash(agreed.where(F.col("quality") == q), "doc_id", drawn[q]) for q in (0, 1)]
    chosen = F.broadcast(parts[0].unionAll(parts[1]))
    sample = documents.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")

    def start():
        return lambda texts: [
            {"vector": zlib.compress(_vector(text, text.encode("utf-8", "replace").split()).astype(np.float16).tobytes(), 1)} for text in texts
        ]

    found = add_struct(sample, "text", "x", StructType.fromDDL("vector binary"), start).select("doc_id", "quality", "x.vector").toPandas()
    if found["quality"].nunique() < 2:
        return None
    found = found.sort_values(["doc_id", "vector"], key=lambda column: column.map(zlib.decompress) if column.name == "vector" else column)
    good = found["quality"].to_numpy(np.float32)
    aside = np.arange(len(found)) % 4 == 3
    weights = fit_linear(_unpacked(found["vector"][~aside]), 2 * good[~aside] - 1, hinge=False, penalty=1e-5, steps=250)
    margins = _unpacked(found["vector"]) @ weights[:-1] + weights[-1]
    slope, intercept = fit_calibration(margins[aside], good[aside])
    return QualityModel(weights, slope, intercept + float(np.log(counts[1] / drawn[1]) - np.log(counts[0] / drawn[0])))


def judge(documents: DataFrame, model: QualityModel | None, rules: QualityRules = QualityRules(), output: str = "rules") -> DataFrame:
    """`documents` with a struct `output` of all measures, the probability and the verdict.

    A NULL or empty text has no words and fails the limits.  Without a model
    (None) the limits alone decide, and the probability is NULL.  Repeated
    rows are judged alike; columns of any other name pass through.
    """
    def start():
        def measure(text: str) -> dict:
            raw = text.encode("utf-8", "replace")
            words = raw.split()
            repeated = repeated_words(words)
            failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeat_percent * len(words)
            likely = None
            if model is not None:
                margin = float(_vector(text, words) @ model.weights[:-1] + model.weights[-1])
                likely = float(sigmoid(np.float64(model.slope * margin + model.intercept)))
            return {
                "n_words": len(words),
                "word_chars": len(text) - (len(raw) - sum(map(len, words))),
                "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
                "n_dup_lines": repeated_lines(raw),
                "n_repeat_words": repeated,
                "base_failed": failed,
                "quality": likely,
                "kept": not failed and (likely is None or likely >= rules.min_probability),
            }

        return lambda texts: [measure(text) for text in texts]

    return add_struct(documents, "text", output, StructType.fromDDL(FIELDS), start)
