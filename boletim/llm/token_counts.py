"""Token counts of byte-level BPE vocabularies, by merging many words at once.

The distinct words of a batch lie one after the other in a flat array of
symbols.  Every round merges, in each word, all places of the pair of lowest
rank, so a round costs a few array operations however many words there are.
Only the number of symbols that survive is kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct
from boletim.llm.byte_pairs import SPLIT

ship_with_tasks(__name__)

KNOWN_WORDS = 500_000
BLOCK_CHARS = 2 << 20
NO_MERGE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Merges:
    """A vocabulary's merges: sorted keys of symbol pairs, each with its rank and the symbol it makes.

    `byte_symbols` has the symbol of each byte value, `special` the strings that
    are one token wherever they stand.
    """

    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    byte_symbols: np.ndarray
    special: tuple[str, ...]


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else the next free one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(value if value in prints else next(free)) for value in range(256)]


def read_merges(path: str) -> Merges:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library.

    The file is part of the program's set-up and is opened on the Spark driver.
    Settings that would change the counts in other ways are refused.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, cutter = settings["model"], settings["pre_tokenizer"]
    plain = cutter["type"] == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
    if model["type"] != "BPE" or settings.get("normalizer") or not plain or model.get("ignore_merges"):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]):
        raise ValueError(f"{path} has special tokens that take in their surroundings")
    ids = model["vocab"]
    parts = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    pairs = np.array([[ids[a], ids[b], ids[a + b]] for a, b in parts], np.int64).reshape(-1, 3)
    born = np.full(max(ids.values(), default=0) + 1, -1)
    born[pairs[::-1, 2]] = np.arange(len(pairs))[::-1]
    if (np.maximum(born[pairs[:, 0]], born[pairs[:, 1]]) >= np.arange(len(pairs))).any():
        raise ValueError(f"{path} uses a symbol before the merge that makes it")
    keys = pairs[:, 0] << 32 | pairs[:, 1]
    order = np.argsort(keys)
    special = sorted((token["content"] for token in settings["added_tokens"]), key=len, reverse=True)
    byte_symbols = np.array([ids[letter] for letter in _byte_letters()], np.int64)
    return Merges(keys[order], order.astype(np.int64), pairs[order, 2], byte_symbols, tuple(special))


def surviving_symbols(words: list[bytes], merges: Merges) -> np.ndarray:
    """How many tokens each word has after all merges; an empty word has none.

    No merge makes a pair that an earlier merge could still join, so all places
    of a word's lowest pair can be merged in the same round.  Where the pair
    overlaps itself, as in a run of one letter, every second place is merged.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = sizes.copy()
    symbol = merges.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    if not len(merges.keys):
        return counts

    rank = np.full(len(symbol), NO_MERGE)
    made = np.zeros(len(symbol), np.int64)

    def look_up(first: np.ndarray) -> None:
        """Rank of the pairs that begin at these places, which have a neighbour to the right in the array."""
        wanted = symbol[first] << 32 | symbol[first + 1]
        at = np.minimum(np.searchsorted(merges.keys, wanted), len(merges.keys) - 1)
        joins = (merges.keys[at] == wanted) & (word[first] == word[first + 1])
        rank[first] = np.where(joins, merges.ranks[at], NO_MERGE)
        made[first] = merges.made[at]

    look_up(np.arange(len(symbol) - 1))
    while len(symbol):
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lengths = np.diff(np.append(begins, len(word)))
        lowest = np.minimum.reduceat(rank, begins)
        finished = lowest == NO_MERGE
        if finished.any():
            counts[word[begins[finished]]] = lengths[finished]
            going = np.repeat(~finished, lengths)
            symbol, word, rank, made = symbol[going], word[going], rank[going], made[going]
            lengths, lowest = lengths[~finished], lowest[~finished]
            if not len(symbol):
                break
        places = np.flatnonzero(rank == np.repeat(lowest, lengths))
        fresh = np.append(True, np.diff(places) > 1)
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
        places = places[(np.arange(len(places)) - run_start) % 2 == 0]

        symbol[places] = made[places]
        stays = np.ones(len(symbol), bool)
        stays[places + 1] = False
        merged = places - np.arange(len(places))
        symbol, word, rank, made = symbol[stays], word[stays], rank[stays], made[stays]
        rank[merged] = NO_MERGE
        touched = np.concatenate([merged, merged[merged > 0] - 1])
        look_up(touched[touched < len(symbol) - 1])
    return counts


def blocks(text: str, limit: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces between other characters, where a new word begins in any case."""
    start = 0
    while len(text) - start > limit:
        cut = text.find(" ", start + limit)
        while 0 < cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if not 0 < cut < len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class Counter:
    """Counts tokens, and keeps the counts of finished words from one batch to the next.

    At most about `KNOWN_WORDS` words are kept; beyond that the store starts
    anew, which costs time but changes no result.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.split = regex.compile(SPLIT).findall
        self.special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None
        self.known: dict[str, int] = {}

    def _plain(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens in a text, and the text between them."""
        if self.special is None or not self.special.search(text):
            return 0, [text]
        parts = self.special.split(text)
        return len(parts) - 1, parts

    def _add(self, totals: list[int], batch: list[tuple[int, list[str]]]) -> None:
        """Add the tokens of these words, each list of them belonging to one text, to the texts' totals."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*(words for _, words in batch)).difference(self.known))
        counts = surviving_symbols([word.encode("utf-8", "replace") for word in new], self.merges)
        self.known.update(zip(new, counts.tolist(), strict=True))
        for number, words in batch:
            totals[number] += sum(map(self.known.__getitem__, words))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals, batch, held = [0] * len(texts), [], 0
        for number, text in enumerate(texts):
            totals[number], parts = self._plain(text)
            for block in (block for part in parts for block in blocks(part)):
                batch.append((number, self.split(block)))
                held += len(block)
                if held >= BLOCK_CHARS:
                    self._add(totals, batch)
                    batch, held = [], 0
        self._add(totals, batch)
        return totals


def count_tokens(documents: DataFrame, merges: Merges, output: str = "tokens") -> DataFrame:
    """`documents` with a struct `output`: the UTF-8 bytes and the tokens of each text.

    A NULL or empty text has none of either.  The spelling of a special token
    inside a text counts as that one token.  Repeated rows are counted alike,
    all other columns pass through, and a column already called `output` is
    replaced.  Long texts are worked through in blocks.
    """

    def start():
        counter = Counter(merges)

        def run(texts: list[str]) -> list[dict]:
            sizes = [len(text.encode("utf-8", "replace")) for text in texts]
            return [{"n_bytes": size, "n_tokens": count} for size, count in zip(sizes, counter.count(texts), strict=True)]

        return run

    return add_struct(documents, "text", output, StructType.fromDDL("n_bytes long, n_tokens long"), start)
