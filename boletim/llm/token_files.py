"""Token-id files with canonical, length-limited Huffman codes.

A file set is a folder with the code (each id and the length of its code word)
and Parquet files of documents in ascending order of their ids.  Each row has
the document's ids as one row of bits, cut into blocks of BLOCK_IDS ids whose
bit offsets are kept.  Blocks are decoded independently, many at a time, with a
table of all bit patterns of the longest code word.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct, kept_in_worker, slices
from boletim.sources.storage import run_folder

ship_with_tasks(__name__)

BLOCK_IDS = 256
LONGEST = 18
END_ID = 2

# Latin letters, and ASCII punctuation without the apostrophe, which may begin a contraction
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
MARKS = r"!-&(-/:-@\[-`{-~"
# byte-level vocabularies write bytes that do not print as the letters from U+0100 on
UNPRINTED = [*range(33), *range(127, 161), 173]
WRITTEN = np.arange(256, dtype="<u2")
WRITTEN[UNPRINTED] = np.arange(256, 256 + len(UNPRINTED))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Length of each id's code word, at most `longest` bits (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # each level merges the coins of all ids with packages of two from the level below
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        merged = merged[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for coins in reversed(levels):
        single = int(coins[:take].sum())
        lengths[order[:single]] += 1
        take = 2 * (take - single)
    return lengths


@dataclass(frozen=True)
class Code:
    """A canonical code: words in the order of their length, then of their id."""

    lengths: np.ndarray

    def words(self) -> np.ndarray:
        order = self._order()
        sizes = self.lengths[order].astype(np.int64)
        longest = int(sizes.max(initial=1))
        starts = np.cumsum(1 << (longest - sizes)) - (1 << (longest - sizes))
        words = np.zeros(len(self.lengths), np.int64)
        words[order] = starts >> (longest - sizes)
        return words

    def table(self) -> tuple[int, np.ndarray]:
        """The longest length, and the id that each pattern of so many bits begins with."""
        order = self._order()
        sizes = self.lengths[order].astype(np.int64)
        longest = int(sizes.max(initial=1))
        table = np.repeat(order, 1 << (longest - sizes)).astype(np.int32)
        return longest, np.append(table, np.zeros((1 << longest) - len(table), np.int32))

    def _order(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]


def pack(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, bytes]:
    """The bits of all ids, and the bit offset of each block."""
    sizes = lengths[ids]
    offsets = np.cumsum(np.append(0, sizes[:-1]), dtype=np.int64)[::BLOCK_IDS] if len(ids) else np.zeros(0, np.int64)
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ids) else 0
    slots = np.zeros(total // 32 + 2)
    for start in range(0, len(ids), 1 << 18):
        size, end = sizes[start : start + (1 << 18)].astype(np.int64), ends[start : start + (1 << 18)]
        slot, place = (end - size) >> 5, (end - size) & 31
        # a word begins in one slot of 32 bits and may reach into the next; no two words share a bit, so sums join them
        window = words[ids[start : start + (1 << 18)]].astype(np.uint64) << (64 - size - place).astype(np.uint64)
        first = int(slot[0])
        for reach, part in enumerate((window >> np.uint64(32), window & np.uint64(0xFFFFFFFF))):
            sums = np.bincount(slot - first, weights=part)
            slots[first + reach : first + reach + len(sums)] += sums
    return slots.astype(">u4").tobytes()[: (total + 7) // 8], offsets.astype("<u8").tobytes()


class Unpacker:
    """Decodes the blocks of many documents side by side."""

    def __init__(self, code: Code):
        self.lengths = code.lengths.astype(np.int64)
        self.longest, self.table = code.table()

    def unpack(self, counts: np.ndarray, bits: list[bytes], offsets: list[bytes]) -> list[np.ndarray]:
        joined = np.frombuffer(b"".join(bits) + bytes(8), np.uint8).astype(np.uint32)
        # any 32 bits that begin at a byte
        wide = joined[:-3] << 24 | joined[1:-2] << 16 | joined[2:-1] << 8 | joined[3:]
        begins = np.cumsum([0, *map(len, bits[:-1])]) * 8
        blocks = [np.frombuffer(o, "<u8").astype(np.int64) + b for o, b in zip(offsets, begins.tolist(), strict=True)]
        at = np.concatenate(blocks) if blocks else np.zeros(0, np.int64)
        per_text = np.array([len(b) for b in blocks], np.int64)
        left = np.full(len(at), BLOCK_IDS)
        filled = per_text > 0
        left[np.cumsum(per_text)[filled] - 1] = (counts[filled] - 1) % BLOCK_IDS + 1
        found = np.zeros((len(at), BLOCK_IDS), np.int32)
        live = np.argsort(-left, kind="stable")
        stops = np.searchsorted(-left[live], -np.arange(1, BLOCK_IDS + 1), side="right")
        place = at[live]
        for step, stop in enumerate(stops.tolist()):
            if not stop:
                break
            place = place[:stop]
            pattern = (wide[place >> 3] << (place & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            ids = self.table[pattern]
            found[live[:stop], step] = ids
            place = place + self.lengths[ids]
        flat = found[np.arange(BLOCK_IDS) < left[:, None]]
        return np.split(flat, np.cumsum(counts)[:-1])


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    A byte-level tokenizer never joins a word to the text before its space, so
    a text is cut before each space and put together from the words' ids.
    Texts in which white space or nothing follows a space are cut into pieces
    as a whole.  Beyond `known_parts` known words, only those of the texts at
    hand are kept; beyond as many known pieces, none.

    The library's splitting costs more than its merges.  Runs of Latin
    letters, of digits and of punctuation and single line breaks are therefore
    split here, and many distinct ones go to the library's merges in one call.
    The library splits all other text itself.
    """

    PIECE = re.compile(
        f" ?(?:[{LETTERS}]+(?![^{MARKS}0-9 \n'])|[0-9]+(?![^{LETTERS}{MARKS} \n'])|[{MARKS}]+(?![^{LETTERS}0-9 \n]))"
        f"|\n(?=[{LETTERS}{MARKS}0-9'])|(?s:.+?)(?= \\S|\\Z)"
    )
    SIMPLE = re.compile(f" ?(?:[{LETTERS}]+|[0-9]+|[{MARKS}]+)|\n")
    LOOSE_SPACE = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"
    MERGED_AT_ONCE = 500

    def __init__(self, path: str, known_parts: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.library.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.all_bytes = all(chr(letter) in vocabulary for letter in WRITTEN.tolist())
        self.known_parts = known_parts
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _merged(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of simple pieces; a token has one letter for each byte, so sizes tell where a piece ends."""
        for start in range(0, len(pieces), self.MERGED_AT_ONCE):
            group = [piece.encode() for piece in pieces[start : start + self.MERGED_AT_ONCE]]
            written = WRITTEN[np.frombuffer(b"\0".join(group), np.uint8)]
            ends = np.cumsum([len(piece) for piece in group])
            written[ends[:-1] + np.arange(len(group) - 1)] = ord(" ")
            row = self.merges.encode_batch_fast([written.tobytes().decode("utf-16-le")], add_special_tokens=False)[0]
            ids = np.array(row.ids, "<u4")
            stops = ((np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * 4).tolist()
            joined = ids.tobytes()
            yield from [joined[first:stop] for first, stop in zip([0, *stops[:-1]], stops, strict=True)]

    def _learn(self, pieces: set[str]) -> None:
        unseen = list(pieces.difference(self.pieces))
        others = [piece for piece in unseen if not self.SIMPLE.fullmatch(piece)] if self.all_bytes else unseen
        simple = list(set(unseen).difference(others)) if others else unseen
        self.pieces.update(zip(simple, self._merged(simple), strict=True))
        found = self.library.encode_batch_fast(others, add_special_tokens=False)
        self.pieces.update((piece, np.array(row.ids, "<u4").tobytes()) for piece, row in zip(others, found, strict=True))

    def _texts(self, texts: list[str]) -> list[bytes]:
        rows = [self.PIECE.findall(text) for text in texts]
        self._learn(set().union(*rows))
        return [b"".join(map(self.pieces.__getitem__, row)) for row in rows]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of words that each follow a space."""
        pieces = self.PIECE.findall("".join([" " + word for word in words]))
        self._learn(set(pieces))
        found = []
        for piece in pieces:
            if piece[0] == " ":
                found.append(self.pieces[piece])
            else:
                found[-1] += self.pieces[piece]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        loose = pc.match_substring_regex(pa.array(texts, pa.string()), self.LOOSE_SPACE).to_pylist()
        cut = [(text, "", "") if whole else text.partition(" ") for text, whole in zip(texts, loose, strict=True)]
        rows = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cut], pa.string()), " ")
        words = rows.flatten().dictionary_encode()
        present = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > self.known_parts:
            self.words = {word: self.words[word] for word in present if word in self.words}
        if len(self.pieces) > self.known_parts:
            self.pieces = {}
        ids = list(map(self.words.get, present))
        unseen = [number for number, known in enumerate(ids) if known is None]
        for number, found in zip(unseen, self._words([present[number] for number in unseen]), strict=True):
            ids[number] = self.words[present[number]] = found
        starts = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(starts.astype(np.int32), np.frombuffer(b"".join(ids), "<u4"))
        taken = lists.take(words.indices)
        ends = taken.offsets.to_numpy()[np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])]
        rest = taken.flatten().to_numpy()
        return [
            np.append(np.frombuffer(head, "<u4"), rest[start:end])
            for head, start, end in zip(self._texts([head for head, _, _ in cut]), ends[:-1].tolist(), ends[1:].tolist(), strict=True)
        ]


def library_encoder(path: str) -> Callable[[], Callable[[list[str]], list[np.ndarray]]]:
    """What a task calls to get a function from texts to their ids, by the tokenizer file at `path`.

    The encoder stays in its Python worker, so later tasks of the same job know
    the words of earlier ones.  Each call of this function begins a new job.
    """
    job = uuid.uuid4().hex
    return lambda: kept_in_worker("library encoder", job, lambda: LibraryEncoder(path)).encode


def write_token_files(
    documents: DataFrame, encoder: Callable[[], Callable[[list[str]], list[np.ndarray]]], vocabulary: int, folder: str
) -> None:
    """Encode (doc_id, text), end each document with END_ID, and write a file set to the new folder `folder`.

    Global counts of the ids decide the code.  NULL and empty texts hold the
    end id alone.  Rows with equal doc_id all stay, ordered by their ids'
    bytes; NULL comes first.  `vocabulary` is one more than the largest id.
    """
    spark = documents.sparkSession
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def start():
        encode = encoder()
        return lambda texts: [{"ids": np.append(row, END_ID).astype(kind).tobytes()} for row in encode(texts)]

    found = add_struct(documents.select("doc_id", "text"), "text", "x", StructType.fromDDL("ids binary"), start)
    found.select("doc_id", "x.ids").write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                total += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    code = Code(code_lengths(counts))
    used = np.flatnonzero(code.lengths)
    table = list(zip(used.tolist(), code.lengths[used].tolist(), strict=True))
    spark.createDataFrame(table, "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before, words = TaskContext.get().partitionId(), 0, code.words()
        for batch in batches:
            for own in slices(batch, "ids"):
                rows = [np.frombuffer(ids, kind) for ids in own.column("ids").to_pylist()]
                packed = [pack(row, code.lengths, words) for row in rows]
                sizes = np.array([len(row) for row in rows], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                columns = [own.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(starts), pa.array(sizes)]
                columns += [pa.array([p[i] for p in packed], pa.binary()) for i in range(2)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start", "n_tokens", "bits", "offsets"])

    kind_of_id = encoded.schema["doc_id"].dataType.simpleString()
    (
        encoded.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(compress, f"doc_id {kind_of_id}, part int, start long, n_tokens long, bits binary, offsets binary")
        .write.option("compression", "none")
        .parquet(f"{folder}/documents")
    )


def read_token_files(spark: SparkSession, folder: str, output: str, fields: str, use: Callable[[np.ndarray], dict]) -> DataFrame:
    """Decode a file set: (doc_id, start, n_tokens) and a struct `output` that `use` makes of each document's ids.

    `start` counts the ids of all documents before it in the order of the files.
    """
    lengths = spark.read.parquet(f"{folder}/code").collect()
    code = Code(np.zeros(max((row["id"] for row in lengths), default=0) + 1, np.uint8))
    for row in lengths:
        code.lengths[row["id"]] = row["bits"]
    stored = spark.read.parquet(f"{folder}/documents")
    sums = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row for each file
    before = np.cumsum([0, *(row["n"] for row in sums)]).tolist()
    names = ["doc_id", "start", "n_tokens"]
    offsets = {row["part"]: start for row, start in zip(sums, before, strict=False)}
    inner = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        unpacker = Unpacker(code)
        for batch in batches:
            for part in slices(batch, "bits", 1 << 20):
                sizes = part.column("n_tokens").to_numpy()
                ids = unpacker.unpack(sizes, part.column("bits").to_pylist(), part.column("offsets").to_pylist())
                starts = part.column("start").to_numpy() + [offsets[p] for p in part.column("part").to_pylist()]
                made = pa.array([use(row) for row in ids], to_arrow_type(inner))
                columns = [part.column("doc_id"), pa.array(starts, pa.int64()), part.column("n_tokens"), made]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, output])

    kind_of_id = stored.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind_of_id}, start long, n_tokens long, {output} {inner.simpleString()}"
    return stored.mapInArrow(run, schema)


def token_file_folder(spark: SparkSession) -> str:
    """A new folder for a file set under the session's shared folder."""
    return f"{run_folder(spark, 'token_files')}/set"
