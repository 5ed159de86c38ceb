"""Byte-level BPE by replaying the merges over many words at once.

The words of a batch of texts are treated as one small corpus.  An inverted
index leads from each mergeable pair of neighbouring tokens to the places
where it stands.  Merges are applied in rank order to all of their places,
and only the neighbours of a merged pair are looked up anew.  Every distinct
word is replayed once; texts are then put together from finished words.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct

ship_with_tasks(__name__)

# The split pattern that belongs to the rank files; white space is spelled out as Unicode's White_Space.
SPACE = r"\t\n\x0b\x0c\r \x85\xa0  -     　"
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
KNOWN_WORDS = 400_000


@dataclass(frozen=True)
class Ranks:
    """A vocabulary of byte strings, each with its id, which is also the rank of the merge that makes it."""

    ids: dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file: on each line a token in base 64, a space and its id.

    The file is part of the program's set-up and is opened on the Spark driver.
    """
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Ranks({base64.b64decode(token): int(number) for token, number in pairs})


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class MergeIndex:
    """All mergeable pairs of tokens, and the replay of merges over a list of words."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        table = np.array(sorted(pairs) or [(-1, -1)], np.int64)
        self.keys, self.made = table[:, 0].copy(), table[:, 1].copy()
        # tokens that join a neighbour in a merge of lower rank than their own
        sides = np.concatenate([self.keys >> 32, self.keys & 0xFFFFFFFF])
        self.turn_back = set(sides[np.tile(self.made, 2) < sides].tolist())
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.made[at], -1)

    def replay(self, words: list[bytes]) -> list[str]:
        """Token ids of each word after all merges, as decimal numbers joined by commas.

        Within a word the pair of lowest rank goes first, and of equal pairs
        the leftmost.  Nearly every rank merges all its places in one turn; of
        places that overlap, as in a run of one letter, every second.  Where the
        new token may make a pair of lower rank, a turn merges one place in every
        word, and further places in the same words wait for the next turn.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_of = np.repeat(np.arange(len(words)), sizes)
        none = len(word_of)
        token = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
        after = np.arange(1, none + 2)
        after[np.cumsum(sizes)[sizes > 0] - 1] = none
        after[none] = none
        before = np.arange(-1, none)
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = none
        before = np.append(before, none)[: none + 1]
        rank_at = np.full(none + 1, -1)
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def note(touched: np.ndarray) -> None:
            """Look up the pairs that begin at these places and enter them in the index."""
            fresh = self.ranks_of(token[touched], token[after[touched]])
            fresh[after[touched] == none] = -1
            rank_at[touched] = fresh
            found = fresh >= 0
            fresh, touched = fresh[found], touched[found]
            if not len(fresh):
                return
            order = np.argsort(fresh, kind="stable")
            fresh, touched = fresh[order], touched[order]
            starts = [0, *(np.flatnonzero(fresh[1:] != fresh[:-1]) + 1).tolist()]
            for rank, start, stop in zip(fresh[starts].tolist(), starts, [*starts[1:], len(fresh)], strict=True):
                if rank not in places:
                    heapq.heappush(queue, rank)
                places[rank].append(touched[start:stop])

        note(np.arange(none))
        while queue:
            rank = heapq.heappop(queue)
            group = places.pop(rank)
            left = group[0] if len(group) == 1 else np.sort(np.concatenate(group))
            left = left[rank_at[left] == rank]
            if len(left) > 1 and rank not in self.turn_back:
                overlaps = after[left[:-1]] == left[1:]
                if overlaps.any():
                    order = np.arange(len(left))
                    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, order))
                    left = left[(order - run_start) % 2 == 0]
            elif len(left) > 1:
                own = word_of[left]
                leads = np.append(True, own[1:] != own[:-1])
                if not leads.all():
                    heapq.heappush(queue, rank)
                    places[rank].append(left[~leads])
                    left = left[leads]
            elif not len(left):
                continue
            right = after[left]
            following = after[right]
            token[left], token[right] = rank, -1
            rank_at[right] = -1
            after[left] = following
            before[following] = left
            ahead = before[left]
            fresh = ahead != none
            # the token ahead may be one that this turn has just made
            fresh[1:] &= ahead[1:] != left[:-1]
            touched = np.concatenate([ahead[fresh], left])
            touched.sort()
            note(touched)

        left_over = token[:-1] >= 0
        ends = np.cumsum(np.bincount(word_of[left_over], minlength=len(words))).tolist()
        ids = list(map(str, token[:-1][left_over].tolist()))
        return [",".join(ids[start:stop]) for start, stop in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes batches of texts, and keeps finished words from one batch to the next.

    At most `KNOWN_WORDS` words are kept; beyond that the store starts anew,
    which costs time but changes no result.
    """

    def __init__(self, ranks: Ranks):
        self.ranks = ranks.ids
        self.merges = MergeIndex(ranks.ids)
        self.split = regex.compile(SPLIT).findall
        self.pieces: dict[str, str] = {}
        self.spaced: dict[str, str] = {}
        self.odd: set[str] = set()

    def _learn(self, pieces: set[str]) -> None:
        new = [piece for piece in pieces if piece not in self.pieces]
        raw = [piece.encode("utf-8", "replace") for piece in new]
        ready = [self.ranks.get(word) for word in raw]
        unready = [i for i, number in enumerate(ready) if number is None]
        self.pieces.update((piece, str(number)) for piece, number in zip(new, ready, strict=True))
        merged = self.merges.replay([raw[i] for i in unready])
        self.pieces.update((new[i], ids) for i, ids in zip(unready, merged, strict=True))

    def _cut(self, part: str) -> list[str] | None:
        """The pieces of a part that follows a space, or None if white space adjoins that space."""
        if part.isalpha():
            return [" " + part]
        if part[:-1].isalpha() and part[-1] in ".,":
            return [" " + part[:-1], part[-1]]
        if not part or part[0].isspace() or part[-1].isspace():
            return None
        return self.split(" " + part)

    def encode(self, texts: list[str]) -> list[str]:
        """The ids of each text as decimal numbers joined by commas.

        A space between two other characters always begins a new piece of the
        split pattern, so texts are cut at spaces first and each distinct part
        is split only once.  A text with any other use of white space around
        a space takes the pattern as a whole.
        """
        if len(self.pieces) + len(self.spaced) > KNOWN_WORDS:
            self.pieces, self.spaced, self.odd = {}, {}, set()
        rows = [text.split(" ") for text in texts]
        heads = [parts.pop(0) for parts in rows]
        unseen = set().union(*rows)
        unseen.difference_update(self.spaced)
        cut = {part: self._cut(part) for part in unseen}
        self.odd.update(part for part, pieces in cut.items() if pieces is None)
        begun = []
        for number, (head, parts) in enumerate(zip(heads, rows, strict=True)):
            if parts and (not head or head[-1].isspace() or not self.odd.isdisjoint(parts)):
                head, rows[number] = texts[number], []
            begun.append(self.split(head))
        self._learn({piece for pieces in (*cut.values(), *begun) if pieces for piece in pieces})
        ids_of = self.pieces.__getitem__
        self.spaced.update((part, ",".join(map(ids_of, pieces or ()))) for part, pieces in cut.items())
        return [
            ",".join([*map(ids_of, pieces), *map(self.spaced.__getitem__, parts)])
            for pieces, parts in zip(begun, rows, strict=True)
        ]


class Decoder:
    """Turns ids, joined by commas, back into bytes."""

    def __init__(self, ranks: Ranks):
        self.bytes_of = {str(number): token for token, number in ranks.ids.items()}

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))) if ids else b""


def encode(documents: DataFrame, ranks: Ranks, output: str = "ids") -> DataFrame:
    """`documents` with a struct `output` of its token ids (array of int) and their number.

    A NULL or empty text has no tokens.  No special tokens are recognised: their
    spelling in a text is ordinary text.  Repeated rows are encoded alike.
    """
    def start():
        encoder = Encoder(ranks)

        def run(texts: list[str]) -> list[dict]:
            rows = [np.array(ids.split(","), np.int32) if ids else np.zeros(0, np.int32) for ids in encoder.encode(texts)]
            return [{"tokens": row, "n_tokens": len(row)} for row in rows]

        return run

    return add_struct(documents, "text", output, StructType.fromDDL("tokens array<int>, n_tokens long"), start)


def decode(tokens: Column, ranks: Ranks) -> Column:
    """The bytes of each row of token ids, as `encode` writes them to `tokens`; NULL stays NULL."""
    size = max(ranks.ids.values(), default=-1) + 1
    pieces = [b""] * size
    for token, number in ranks.ids.items():
        pieces[number] = token
    table = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.fromiter(map(len, pieces), np.int64, size)
    starts = np.cumsum(lengths) - lengths

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        def text(row: np.ndarray) -> bytes:
            sizes = lengths[row]
            ends = np.cumsum(sizes)
            return table[np.repeat(starts[row] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()

        return pa.array([None if row is None else text(np.array(row, np.int64)) for row in rows.to_pylist()], pa.binary())

    return decoded(tokens)


def round_trip(documents: DataFrame, ranks: Ranks, output: str = "digest") -> DataFrame:
    """`documents` with a struct `output` of digests: its ids, and the text decoded from them.

    `ids_sha256` is the SHA-256 of the decimal ids joined by commas, and
    `decoded_sha256` that of the decoded bytes, to compare with the text's own.
    """
    from hashlib import sha256

    def start():
        encoder, decoder = Encoder(ranks), Decoder(ranks)

        def run(texts: list[str]) -> list[dict]:
            return [
                {
                    "n_tokens": ids.count(",") + 1 if ids else 0,
                    "ids_sha256": sha256(ids.encode()).hexdigest(),
                    "decoded_sha256": sha256(decoder.decode(ids)).hexdigest(),
                }
                for ids in encoder.encode(texts)
            ]

        return run

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_struct(documents, "text", output, StructType.fromDDL(fields), start)
