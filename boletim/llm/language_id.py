"""Language identification in two steps: the language family, then the language within it.

Both steps vote with one-versus-one linear support vector machines over
hashed character n-grams.  Machines of the second step are fitted on the
rows of one family only, so they learn what tells close relatives apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct
from boletim.llm.linear import character_vector, fit_linear, sigmoid

ship_with_tasks(__name__)

UNDETERMINED = "und"
GRAMS = (1, 2, 3)
SHARED_IDS = 200_000

# Language codes by family; a code that is not listed forms the family "other" with its like.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "bg", "hr", "sl"),
}


@dataclass
class Machines:
    """One-versus-one linear support vector machines over the classes `names`."""

    names: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Machines:
        names = sorted(set(labels))
        found = []
        for first, second in combinations(names, 2):
            own = (labels == first) | (labels == second)
            found.append(fit_linear(rows[own], np.where(labels[own] == first, 1.0, -1.0), hinge=True))
        return cls(names, np.array(found, np.float32))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most votes, then largest summed margin; and how sure its closest duel is, from 0 to 1."""
        votes = np.zeros((len(rows), len(self.names)))
        if len(self.names) > 1:
            margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
            for column, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
                soft = np.tanh(margins[:, column]) * 0.4 / len(self.names)
                votes[:, a] += (margins[:, column] >= 0) + soft
                votes[:, b] += (margins[:, column] < 0) - soft
        best = votes.argmax(axis=1)
        sure = np.ones(len(rows))
        if len(self.names) > 1:
            for column, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
                side = np.where(best == a, 1, np.where(best == b, -1, 0))
                sure = np.where(side == 0, sure, np.minimum(sure, sigmoid(3 * side * margins[:, column])))
        return best, sure


@dataclass
class LanguageModel:
    families: Machines
    languages: dict[str, Machines]


def _vectors(texts: list[str]) -> np.ndarray:
    return np.stack([character_vector(text.lower(), GRAMS) for text in texts])


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes), "other")


def fit(documents: DataFrame, sample_rows_per_language: int = 400) -> LanguageModel | None:
    """Fit on documents (doc_id, text, lang), at most so many rows of each language, chosen by hashed id.

    Rows without text or language teach nothing, and of rows that repeat an id
    and language one is learned.  None is returned if no row is left.  Texts
    are read in place: only the chosen ids travel, to all tasks where they are
    at most SHARED_IDS and by a shuffle beyond.
    """
    known = documents.where("text is not null and lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang")
        .withColumn("place", F.dense_rank().over(order))
        .where(F.col("place") <= sample_rows_per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    if known.select("lang").distinct().count() * sample_rows_per_language <= SHARED_IDS:
        chosen = F.broadcast(chosen)
    sample = known.select("doc_id", "text", "lang").join(chosen, ["doc_id", "lang"], "left_semi")
    sample = sample.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))

    def start():
        return lambda texts: [{"vector": row.astype(np.float16).tobytes()} for row in _vectors(texts)]

    found = add_struct(sample, "text", "x", StructType.fromDDL("vector binary"), start)
    found = found.select("doc_id", "lang", "x.vector").toPandas().sort_values(["doc_id", "lang", "vector"])
    if found.empty:
        return None
    rows = np.stack([np.frombuffer(v, np.float16) for v in found["vector"]]).astype(np.float32)
    langs = found["lang"].to_numpy(str)
    kinds = np.array([family_of(lang) for lang in langs])
    within = {kind: Machines.fit(rows[kinds == kind], langs[kinds == kind]) for kind in sorted(set(kinds))}
    return LanguageModel(Machines.fit(rows, kinds), within)


def identify(documents: DataFrame, model: LanguageModel | None, output: str = "language") -> DataFrame:
    """`documents` with a struct `output` of the predicted language and a score from 0 to 1.

    A text that is NULL or has no letter is undetermined (`und`, score 0), as
    is every text without a model.  Only the text is read.
    """

    def start():
        def predict(texts: list[str]) -> list[dict]:
            answers = [{"lang": UNDETERMINED, "score": 0.0} for _ in texts]
            lettered = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
            if model is None or not lettered:
                return answers
            rows = _vectors([texts[i] for i in lettered])
            kinds, sure = model.families.predict(rows)
            for number, kind in enumerate(model.families.names):
                own = np.flatnonzero(kinds == number)
                if len(own):
                    machines = model.languages[kind]
                    langs, surer = machines.predict(rows[own])
                    for at, lang, score in zip(own, langs, sure[own] * surer, strict=True):
                        answers[lettered[at]] = {"lang": machines.names[lang], "score": float(score)}
            return answers

        return predict

    return add_struct(documents, "text", output, StructType.fromDDL("lang string, score double"), start)
