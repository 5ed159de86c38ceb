"""Finding benchmark passages in training documents with a full-text index for each shard.

Each Spark task turns the documents it reads into shards of bounded size and
builds an FM-index over the words of each: a suffix array, its
Burrows-Wheeler transform in a wavelet matrix, and sampled suffix positions.
All benchmark windows are then searched backwards at once, their places are
located through the samples, and overlapping places merge into spans.

Words that no benchmark item uses cannot be part of a match.  They separate
stretches of known words; stretches shorter than the shortest window are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct

ship_with_tasks(__name__)

WINDOW = 13
SAMPLE = 16
SLICE_WORDS = 1_000_000

# Digits, lower-case letters and all bytes beyond ASCII make words; every other byte separates them.
_SEPARATE = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().translate(_SEPARATE).split()


@dataclass(frozen=True)
class Windows:
    """Distinct windows of a benchmark slice: word numbers by length, and the items each occurs in."""

    vocabulary: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def windows_of(items: list[tuple[str | None, list[bytes]]]) -> Windows:
    """Every run of WINDOW words of each item; an item of fewer words is one window."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = defaultdict(set)
    for name, words in items:
        codes = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words]
        for start in range(max(1, len(codes) - WINDOW + 1) if codes else 0):
            owners[tuple(codes[start : start + WINDOW])].add(name)
    by_length: dict[int, list] = defaultdict(list)
    for window in sorted(owners):
        by_length[len(window)].append(window)
    return Windows(
        vocabulary,
        {size: np.array(rows, np.int64) for size, rows in by_length.items()},
        {size: [sorted(i for i in owners[row] if i is not None) for row in rows] for size, rows in by_length.items()},
    )


class BitRank:
    """Counts of one-bits before any place of a bit row."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view("<u8")
        self.words = packed
        self.sums = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.sums[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletMatrix:
    """Ranks of any symbol in a row of symbols, one level of bits after the other."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1 == 1
            self.levels.append((level, BitRank(ones), int((~ones).sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        start = np.zeros_like(at)
        for level, ranks, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            ones_start, ones_at = ranks.ones(start), ranks.ones(at)
            start = np.where(one, zeros + ones_start, start - ones_start)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - start


class FullTextIndex:
    """FM-index of a row of symbols in which 0 separates stretches; each stretch ends with one."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.size = len(symbols)
        order = suffix_array(symbols)
        before = symbols[order - 1]
        self.transform = WaveletMatrix(before, max(1, int(largest).bit_length()))
        self.before = before
        self.first = np.searchsorted(np.sort(symbols), np.arange(largest + 2))
        # the start of each stretch is sampled too, so no walk crosses a separator
        kept = (order % SAMPLE == 0) | (before == 0)
        self.sampled = BitRank(kept)
        self.kept, self.positions = kept, order[kept]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each pattern, found from its last symbol to its first."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        live = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[live, column]
            low[live] = self.first[symbol] + self.transform.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.transform.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        found = np.zeros(len(patterns), bool)
        found[live] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.first[symbol] + self.transform.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.positions[self.sampled.ones(rows)] + steps


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; separators count as different from each other."""
    size = len(symbols)
    separators = symbols == 0
    rank = symbols + separators.sum()
    rank[separators] = np.arange(separators.sum())
    length = 1
    while True:
        second = np.append(rank[length:], np.full(min(length, size), -1))[:size]
        key = rank * (max(size, int(rank.max()) + 1) + 1) + second + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        fresh = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        rank = np.empty(size, np.int64)
        rank[order] = fresh
        if fresh[-1] == size - 1:
            return order
        length *= 2


def _spans(text: str, covered: np.ndarray) -> list[dict]:
    """Code-point spans of stretches of covered words."""
    import re

    places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def match(texts: list[str], windows: Windows) -> list[dict]:
    """For each text of one shard: its words, the words inside any window, the items and the merged spans."""
    rows = [words_of(text) for text in texts]
    results = [{"n_words": len(words), "n_hit": 0, "items": [], "spans": []} for words in rows]
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) + 1
    begins = np.cumsum(sizes) - sizes
    codes = np.zeros(int(sizes.sum()) + 1, np.int64)
    for begin, words in zip(begins.tolist(), rows, strict=True):
        codes[begin : begin + len(words)] = np.fromiter(map(windows.vocabulary.get, words, repeat(0)), np.int64, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 0, [0]]).astype(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    enough = stops - starts >= min(windows.by_length, default=1)
    starts, stops = starts[enough], stops[enough]
    if not len(starts) or not windows.by_length:
        return results
    lengths = stops - starts + 1  # the separator behind each stretch included
    ends = np.cumsum(lengths)
    origin = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
    index = FullTextIndex(codes[origin], len(windows.vocabulary))

    change = np.zeros(len(codes) + 1, np.int64)
    named: dict[int, set] = defaultdict(set)
    for size, patterns in windows.by_length.items():
        low, high = index.search(patterns)
        counts = high - low
        pattern = np.repeat(np.arange(len(patterns)), counts)
        places = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at = origin[index.locate(places)]
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        text_of = np.searchsorted(begins, at, side="right") - 1
        for text, which in np.unique(np.stack([text_of, pattern]), axis=1).T.tolist():
            named[text].update(windows.items[size][which])
    covered = np.cumsum(change) > 0
    for text, items in named.items():
        own = covered[begins[text] : begins[text] + sizes[text] - 1]
        results[text] = {
            "n_words": len(own),
            "n_hit": int(own.sum()),
            "items": sorted(items),
            "spans": _spans(texts[text], own),
        }
    return results


def _benchmark_slices(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark items in slices of about SLICE_WORDS words, read one partition at a time."""
    own: list = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("name"), "text").toLocalIterator():
        words = words_of(row["text"] or "")
        if size and size + len(words) > SLICE_WORDS:
            yield own
            own, size = [], 0
        own.append((row["name"], words))
        size += len(words)
    yield own


def find_passages(documents: DataFrame, benchmark: DataFrame, output: str = "benchmark") -> DataFrame:
    """`documents` with a struct `output` of the benchmark passages in each text.

    `n_words` and `n_hit` count the words of the text and those inside any
    occurrence of a window, `items` lists the ids of the items with such
    windows (as text, sorted), `spans` the merged passages in code points, and
    `contaminated` tells whether at least one word in twenty is hit.  NULL
    texts and items have no words.

    The benchmark goes to the tasks in slices of bounded size; with more than
    one slice the documents are searched once for each, and the finds are merged.
    """
    fields = StructType.fromDDL("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>")
    found = documents.drop(output)
    parts: list[str] = []
    for number, items in enumerate(_benchmark_slices(benchmark)):
        windows = windows_of(items)

        def start(windows=windows):
            return lambda texts: match(texts, windows)

        parts.append(f"__{output}_{number}")
        found = add_struct(found, "text", parts[-1], fields, start)
    if len(parts) == 1:
        joined = F.col(parts[0])
    else:
        joined = _merge_slices(parts)
    hit, words = joined["n_hit"], joined["n_words"]
    return found.withColumn(output, joined.withField("contaminated", (hit > 0) & (20 * hit >= words))).drop(*parts)


def without_spans(text: str, spans: str) -> Column:
    """The text column without the code points inside its sorted, separate spans."""
    size = F.size(spans)

    def between(i: Column) -> Column:
        begin = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        end = F.coalesce(F.get(spans, i)["start"], F.length(text))
        return F.col(text).substr(begin + 1, end - begin)

    kept = F.transform(F.sequence(F.lit(0), size), between)
    return F.when(size > 0, F.array_join(kept, "")).otherwise(F.col(text))


def _merge_slices(parts: list[str]):
    """One struct from the finds of several benchmark slices.

    Hit words are counted by the union of the spans, so a word that two slices hit counts once.
    """
    merge = F.udf(_merge, "struct<n_hit: bigint, spans: array<struct<start: int, end: int>>>")
    both = merge(F.col("text"), F.flatten(F.array(*[f"{p}.spans" for p in parts])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{p}.items" for p in parts]))))
    return F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"), both["n_hit"].alias("n_hit"), items.alias("items"), both["spans"].alias("spans")
    )


def _merge(text: str | None, spans: list) -> tuple[int, list]:
    merged: list[list[int]] = []
    hit = 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and len(words_of(text[merged[-1][1] : start])) == 0:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in merged:
        hit += len(words_of(text[start:end]))
    return hit, [(start, end) for start, end in merged]
