"""Hashed n-gram features of a text and small linear models over them.

The models are fitted in one process on a bounded sample of rows whose
feature vectors were computed in Spark tasks; they are then a few
thousand weights that travel with the scoring tasks.
"""

from __future__ import annotations

import zlib

import numpy as np

from boletim.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

BITS = 11
WIDTH = 1 << BITS
BLOCK = 1 << 20
MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917), np.uint32(668265263))


def _buckets(columns: list[np.ndarray]) -> np.ndarray:
    mixed = columns[0] * MIX[0]
    for value, odd in zip(columns[1:], MIX[1:], strict=False):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * odd + value * MIX[0]
    return ((mixed * MIX[1]) >> np.uint32(32 - BITS)).astype(np.int64)


def _gram_counts(codes: np.ndarray, n: int) -> np.ndarray:
    counts = np.zeros(WIDTH, np.int64)
    for start in range(0, max(0, len(codes) - n + 1), BLOCK):
        block = codes[start : start + BLOCK + n - 1]
        counts += np.bincount(_buckets([block[i : len(block) - n + 1 + i] for i in range(n)]), minlength=WIDTH)
    return counts


def character_vector(text: str, sizes: tuple[int, ...]) -> np.ndarray:
    """Square roots of the relative frequencies of hashed character n-grams, one block for each size."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.concatenate([_relative(_gram_counts(codes, n)) for n in sizes])


def word_vector(words: list[bytes], sizes: tuple[int, ...]) -> np.ndarray:
    """The same for hashed word n-grams."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return np.concatenate([_relative(_gram_counts(codes, n)) for n in sizes])


def _relative(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(rows: np.ndarray, signs: np.ndarray, hinge: bool, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias that separate signs -1 and 1, by accelerated gradient steps.

    The loss is the squared hinge of a linear support vector machine, or the
    logistic loss.  Both signs weigh the same, however many rows they have.
    """
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    size = np.square(rows).sum(axis=1).max() + 1
    rate = 1 / ((2 if hinge else 0.25) * size + penalty)
    weights = np.zeros(rows.shape[1] + 1, np.float32)
    ahead = weights.copy()
    for step in range(steps):
        margin = signs * (rows @ ahead[:-1] + ahead[-1])
        pull = 2 * np.maximum(0, 1 - margin) if hinge else sigmoid(-margin)
        pull = (pull * signs * share).astype(np.float32)
        gradient = np.append(rows.T @ pull, pull.sum()) - penalty * np.append(ahead[:-1], 0)
        last, weights = weights, ahead + rate * gradient
        ahead = weights + step / (step + 3) * (weights - last)
    return weights.astype(np.float32)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities, by Newton steps on smoothed labels."""
    positive, negative = labels.sum(), (1 - labels).sum()
    wanted = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    design = np.column_stack([margins, np.ones(len(margins))]).astype(np.float64)
    found = np.zeros(2)
    for _ in range(50):
        likely = sigmoid(design @ found)
        curve = design.T @ (design * (likely * (1 - likely))[:, None]) + 1e-3 * np.eye(2)
        found = found + np.linalg.solve(curve, design.T @ (wanted - likely) - 1e-3 * found)
    return float(found[0]), float(found[1])
