"""Removing long passages that stand more than once in a corpus, byte for byte.

Every string of MATCH bytes that also starts anywhere else goes.  Equal
strings contain the same short grams, so each string is filed under the
smallest fingerprint of its grams.  Neighbouring strings mostly share it and
travel as one slice of text; slices whose fingerprint occurs only once in the
corpus cannot match and are not sent.  Of equal slices that one task reads, it
sends the first and marks all as repeated, so that copies of one text are sent
once by each task and not once for each document.  Only the slices at the ends
of a passage, which hold some of the text around it, go out for each document.

The slices of one fingerprint meet in one task.  It keeps a logarithmic family
of suffix arrays: each new batch of slices gets a suffix array, is scanned
against the existing levels for matches, and levels of like size are merged,
so every suffix is merged only a logarithmic number of times.  Suffixes are
ordered by a 64-bit name of their first MATCH bytes, as only equality counts;
strings that share a name are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import slices, texts_of
from boletim.sources.storage import run_folder

ship_with_tasks(__name__)

MATCH = 200
GRAM = 32
BLOCK = 1 << 20
INDEX_BYTES = 8 << 20
KNOWN_SLICES = 250_000
FILTER_BITS = 28  # the filter of repeated fingerprints takes at most 32 MB

ONE, TWO, THREE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29)


def names(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit names of all strings of `size` bytes; each is put together from names of shorter strings."""

    def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * ONE
        mixed ^= mixed >> THREE
        mixed += right
        mixed *= TWO
        return mixed

    power = (data.astype(np.uint64) + np.uint64(1)) * TWO
    width, done, total = 1, 0, None
    while True:
        if size & width:
            own = power[done:]
            total = own if total is None else join(total[: len(own)], own[: len(total)])
            done += width
        if done == size:
            break
        power = join(power[:-width], power[width:]) if len(power) > width else power[:0]
        width *= 2
    total = total[: max(0, len(data) - size + 1)]
    return total ^ (total >> THREE)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window of `width` values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:])


def filed(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings that are filed under one fingerprint.

    Gives the fingerprints, first starts and numbers of starts, and whether the
    gram stands more than once in a run, as in text that repeats itself at once.
    """
    place = np.uint64((1 << 21) - 1)
    for begin in range(0, len(text) - MATCH + 1, BLOCK):
        grams = names(np.frombuffer(text[begin : begin + BLOCK + MATCH - 1], np.uint8), GRAM)
        # the lowest bits carry the place, so the minimum tells where its gram begins
        placed = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        at = smallest(placed, MATCH - GRAM + 1) & place
        keys = grams[at] * TWO  # minima are small numbers; this spreads them out again
        first = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        stops = np.append(first[1:], len(keys))
        yield keys[first].view(np.int64), begin + first, stops - first, at[first] != at[stops - 1]


class SuffixFamily:
    """Suffix arrays in levels of growing size over one text; `repeated` marks where a string begins that has met its equal.

    Strings with the same name are compared byte for byte.  One that differs
    takes a further name and is looked up again, so a name stands for one string.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.text, self.repeated = np.zeros(0, np.uint8), np.zeros(0, bool)
        self.size = 0

    def add(self, text: bytes, begins: np.ndarray) -> None:
        """Add a text and those of its strings that begin at the given places."""
        own, base = np.frombuffer(text, np.uint8), self.size
        self.size += len(own)
        if self.size > len(self.text):
            room = max(self.size, 2 * len(self.text)) - len(self.text)
            self.text, self.repeated = (np.append(a, np.zeros(room, a.dtype)) for a in (self.text, self.repeated))
        self.text[base : self.size] = own
        keys, places = names(own, MATCH)[begins], begins + base
        while len(keys):
            order = np.argsort(keys)
            keys, places = keys[order], places[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            distinct, known, new = keys[first], places[first], np.ones(len(first), bool)
            for level, there in self.levels:
                at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
                met = level[at] == distinct
                known[met] = there[at[met]]
                new &= ~met
            if new.any():
                self._add_level(distinct[new], known[new])
            known = np.repeat(known, np.diff(np.append(first, len(keys))))
            again = np.flatnonzero(known != places)
            again = again[np.argsort(places[again])]
            same = self._equal(places[again], known[again])
            self.repeated[places[again[same]]] = self.repeated[known[again[same]]] = True
            keys, places = keys[again[~same]] * ONE + TWO, places[again[~same]]

    def _add_level(self, keys: np.ndarray, places: np.ndarray) -> None:
        self.levels.append((keys, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, at_a), (b, at_b) = self.levels[-2:]
            merged = np.concatenate([a, b])
            order = np.argsort(merged, kind="stable")
            self.levels[-2:] = [(merged[order], np.concatenate([at_a, at_b])[order])]

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings at `a` (in order) equal those at `b`."""
        strings = np.lib.stride_tricks.sliding_window_view(self.text[: self.size], MATCH)

        def compare(rows: np.ndarray) -> np.ndarray:
            parts = [rows[at : at + 16_384] for at in range(0, len(rows), 16_384)]
            return np.concatenate([np.zeros(0, bool), *((strings[a[p]] == strings[b[p]]).all(axis=1) for p in parts)])

        # behind a pair of equal strings, the next pair is equal if its last bytes are
        follows = np.append(False, (np.diff(a) == 1) & (np.diff(b) == 1))[: len(a)]
        last = self.text[a + MATCH - 1] == self.text[b + MATCH - 1]
        if last.all() and compare(np.flatnonzero(~follows)).all():
            return last
        return compare(np.arange(len(a)))


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, end) of the bytes in repeated strings, from slices (row, start, end, bytes).

    A slice without bytes is known to be repeated and passes through.
    """
    family, rows, starts, sizes = SuffixFamily(), [], [], []
    for batch in batches:
        sent = batch.column("bytes").is_valid()
        yield batch.select(["row", "start", "end"]).filter(pc.invert(sent))
        for part in slices(batch.filter(sent), "bytes", INDEX_BYTES):
            texts = part.column("bytes").to_pylist()
            sizes.append(np.fromiter(map(len, texts), np.int64, len(texts)))
            rows.append(part.column("row").to_numpy())
            starts.append(part.column("start").to_numpy())
            inside = np.ones(int(sizes[-1].sum()), bool)
            for back in range(1, MATCH):  # no string may run into the next slice
                inside[np.cumsum(sizes[-1]) - back] = False
            family.add(b"".join(texts), np.flatnonzero(inside))
    if not rows:
        return
    row, start, size = map(np.concatenate, (rows, starts, sizes))
    ends = np.cumsum(size)
    edges = np.flatnonzero(np.diff(family.repeated[: family.size], prepend=False, append=False))
    opened, closed = edges[::2], edges[1::2]
    slice_of = np.searchsorted(ends, opened, side="right")
    shift = start[slice_of] - (ends - size)[slice_of]
    for at in range(0, len(opened), 100_000):
        cut = slice(at, at + 100_000)
        columns = [row[slice_of[cut]], opened[cut] + shift[cut], closed[cut] + shift[cut] + MATCH - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row, start, end): byte spans inside repeated strings, for texts (row, text); spans may overlap."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = [run for text in texts_of(part, "text") for run in filed(text.encode("utf-8", "replace"))]
                found = [keys for key, _, _, again in runs for keys in (key, key[again])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["key"])

    path = f"{run_folder(texts.sparkSession, 'repeated_text')}/keys"
    texts.select("text").mapInArrow(name, "key long").groupBy("key").count().where("count > 1").select("key").write.parquet(path)
    keys = texts.sparkSession.read.parquet(path)
    bits = min(FILTER_BITS, max(15, int(16 * keys.count()).bit_length()))
    shift = 64 - bits
    place = F.shiftrightunsigned("key", shift)
    marked = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits")
    )
    known = np.zeros((1 << (bits - 15), 4096), np.uint8)
    for part, row in marked.toLocalIterator():
        known[part] = np.frombuffer(row, np.uint8)
    known = known.ravel()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, tuple[int, int, int] | None] = {}  # by digest: a slice read once so far, None after its second
        for batch in batches:
            for part in slices(batch, "text"):
                made: list[tuple[int, int, int, int, bytes | None]] = []
                if len(first) > KNOWN_SLICES:  # later equals are sent once more, which changes no result
                    first.clear()
                for row, text in zip(part.column("row").to_pylist(), texts_of(part, "text"), strict=True):
                    raw = text.encode("utf-8", "replace")
                    for key, start, count, _ in filed(raw):
                        at = key.view(np.uint64) >> np.uint64(shift)
                        may = known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
                        for k, s, n in zip(key[may].tolist(), start[may].tolist(), count[may].tolist(), strict=True):
                            own = (row, s, s + n + MATCH - 1)
                            passage = raw[s : own[2]]
                            digest = blake2b(passage, digest_size=16).digest()
                            if digest not in first:
                                first[digest] = own
                                made.append((k, *own, passage))
                                continue
                            # known repeats need no meeting, so they are dealt out by their row
                            made += [(again[0], *again, None) for again in (first[digest], own) if again]
                            first[digest] = None
                columns = zip(*made, strict=True) if made else [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    fields = pa.schema([*((name, pa.int64()) for name in ("key", "row", "start", "end")), ("bytes", pa.binary())])
    filed_text = texts.select("row", "text").mapInArrow(cut, "key long, row long, start long, end long, bytes binary")
    return filed_text.repartition("key").drop("key").mapInArrow(_repeated_spans, "row long, start long, end long")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256): each document without its repeated passages.

    `kept` holds the remaining bytes in order; they may begin or end within a
    character.  NULL counts as empty.  Texts under MATCH bytes keep everything.
    A row that repeats another one in full loses all passages, as the other does.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(texts).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, found in zip(texts_of(part, "text"), part.column("spans").to_pylist(), strict=True):
                    raw, done, removed, runs, kept = text.encode("utf-8", "replace"), -1, 0, 0, []
                    position = 0
                    for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                        if start > done:
                            kept.append(raw[position:start])
                            runs += 1
                            removed += end - start
                        else:
                            removed += max(0, end - done)
                        position = done = max(done, end)
                    rest = b"".join([*kept, raw[position:]])
                    rows.append((len(raw), removed, runs, rest, sha256(rest).hexdigest()))
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], names=fields)

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)
