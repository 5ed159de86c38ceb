"""Finding credentials in texts: fixed patterns, and a sequence model for what they miss.

The model is a linear-chain conditional random field.  It tags each token as
the beginning (B), the inside (I) or the outside (O) of a secret from the
token's shape, the words around it and features of the whole file.  The best
tags are found by Viterbi's algorithm.  It learns from the fixed patterns'
own finds in a bounded sample of the whole table, and from made-up secrets of
many other shapes that are planted into stretches of that sample.

Tokens end at white space and quotes only, so that a password with symbols is
one token, and every token may get any tag.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.shipping import ship_with_tasks
from boletim.llm.batches import add_struct, slices, texts_of

ship_with_tasks(__name__)

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
PLACEHOLDER = "[SECRET]"

QUOTES = "\"'`\u2018\u2019\u201c\u201d\u201e\u00ab\u00bb"
DIGIT, LOWER, UPPER, LETTER, SYMBOL = 1, 2, 4, 8, 16
LAST_CODE = 0x3001

SIZES = (2, 4, 8, 16, 24, 40)
CHANGES = (1, 2, 3, 5, 9)
LEVELS = (0.001, 0.01, 0.05, 0.1, 0.3)
NEIGHBOURS = 256
# how many values each feature of a token has: size with kinds of characters, kinds alone, size with whether
# letters and digits mix, changes of kind, four neighbours (three before, one behind), what stands before, digits and
# symbols in the file, size with changes of kind within its letters and digits, and one that all tokens share
WIDTHS = (7 * 32, 32, 7 * 2, 6, *[NEIGHBOURS] * 4, 4, 6, 6, 7 * 6, 1)
CONTEXT = slice(4, 9)
BEFORE, BEHIND, FILE = slice(4, 7), 7, slice(9, 11)
OFFSETS = np.cumsum((0, *WIDTHS))[:-1]
PADDING = sum(WIDTHS)
UNKNOWN = PADDING + 1
FEATURES = PADDING + 2
REACH = 4
PLANTED = 1000
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
NEVER = -1e4


def pattern_spans(text: str, raw: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find; `raw` is the same text in UTF-8."""
    found = []
    lower = raw.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if max(map(len, raw.split()), default=0) >= 32:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _character_kinds() -> np.ndarray:
    """The kind of each character as one bit, 0 for white space and quotes; all after the last code are letters."""

    def kind(char: str) -> int:
        if char.isspace() or char in QUOTES:
            return 0
        if char.isdigit():
            return DIGIT
        if char.isalpha():
            return LOWER if char.islower() else UPPER if char.isupper() else LETTER
        return SYMBOL

    return np.array([*map(kind, map(chr, range(LAST_CODE))), LETTER], np.uint8)


def _character_hashes() -> np.ndarray:
    """A fixed random number for each character, the same for both cases; 0 for white space and quotes."""
    drawn = np.random.default_rng(5).integers(1, 1 << 32, LAST_CODE + 1, np.uint32)
    lower = [ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(LAST_CODE + 1))]
    return np.where(CHARACTER_KINDS > 0, drawn[np.minimum(lower, LAST_CODE)], 0).astype(np.uint32)


CHARACTER_KINDS = _character_kinds()
CHARACTER_HASHES = _character_hashes()
IS_QUOTE, ENDS_NAME = (np.isin(np.arange(LAST_CODE + 1), [*map(ord, chars)]) for chars in (QUOTES, ":=>"))


@dataclass(frozen=True)
class Tokens:
    """Start, end (exclusive), features and hashed word of all tokens; `odd` ones look unlike a plain word."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    words: np.ndarray
    odd: np.ndarray


def tokens_of(text: str) -> Tokens:
    """All tokens of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    places = np.minimum(codes, LAST_CODE)
    kinds = CHARACTER_KINDS[places]
    solid = kinds > 0
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Tokens(starts, ends, np.zeros((0, len(WIDTHS)), np.int64), starts, np.zeros(0, bool))
    change = np.zeros(len(codes), bool)
    change[:-1] = (kinds[1:] != kinds[:-1]) & solid[1:] & solid[:-1]
    changes = np.add.reduceat(change, starts, dtype=np.int32)
    change[:-1] &= (kinds[1:] != SYMBOL) & (kinds[:-1] != SYMBOL)
    mixed = np.add.reduceat(change, starts, dtype=np.int32)
    held = np.bitwise_or.reduceat(kinds, starts)
    words = np.add.reduceat(CHARACTER_HASHES[places], starts, dtype=np.uint32)
    near = np.zeros(len(starts) + 4, np.int64)
    near[3:-1] = (words * np.uint32(2654435761)) >> np.uint32(24)
    size = np.searchsorted(SIZES, ends - starts, side="right")
    quoted = (starts > 0) & IS_QUOTE[places[starts - 1]]
    named = np.zeros(len(starts), bool)
    named[1:] = ENDS_NAME[places[ends[:-1] - 1]]
    digits = np.count_nonzero(kinds == DIGIT) / len(codes)
    symbols = np.count_nonzero(kinds == SYMBOL) / len(codes)
    features = np.empty((len(starts), len(WIDTHS)), np.int64)
    columns = (
        size * 32 + held,
        held,
        size * 2 + ((held & DIGIT > 0) & (held & (LOWER | UPPER | LETTER) > 0)),
        np.searchsorted(CHANGES, changes, side="right"),
        *(near[at : at + len(starts)] for at in (0, 1, 2, 4)),
        quoted * 2 + named,
        np.searchsorted(LEVELS, digits, side="right"),
        np.searchsorted(LEVELS, symbols, side="right"),
        size * 6 + np.searchsorted(CHANGES, mixed, side="right"),
        0,
    )
    for at, column in enumerate(columns):
        features[:, at] = column + OFFSETS[at]
    return Tokens(starts, ends, features, near[3:-1], (held & DIGIT > 0) | (changes >= 3) | (size >= 4))


@dataclass(frozen=True)
class TagModel:
    """`emission` (features x tags) and `transition` (tag x next tag)."""

    emission: np.ndarray
    transition: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """The score of each tag for each token."""
        scores = self.emission[features[..., 0]]
        for at in range(1, features.shape[-1]):
            scores += self.emission[features[..., at]]
        return scores

    def may_be_secret(self, scores: np.ndarray) -> np.ndarray:
        """False for tokens that are outside on the best path, whatever the tags around them.

        Take any path with another tag there, make that tag O, and an I after it B:
        if the path gains by this under all neighbours, the best path has O there.
        """
        move = self.transition
        following = np.zeros(len(scores))
        following[:-1] = scores[1:, INSIDE] - scores[1:, BEGIN]
        following += max(0, (move[INSIDE] - move[BEGIN]).max())
        may = np.zeros(len(scores), bool)
        for tag in (BEGIN, INSIDE):
            before = max(0, (move[:, tag] - move[:, OUTSIDE]).max())
            after = max(0, (move[tag] - move[OUTSIDE])[:INSIDE].max())
            inside = move[tag, INSIDE] - move[OUTSIDE, BEGIN] + following
            may |= scores[:, tag] - scores[:, OUTSIDE] + before + np.maximum(after, inside) >= 0
        return may

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tags of a whole text (Viterbi).

        Only stretches between tokens that are surely outside need the search step by step.
        """
        scores = self.potentials(features)
        tags = np.zeros(len(scores), np.int8)
        edges = np.flatnonzero(np.diff(self.may_be_secret(scores), prepend=False, append=False))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            first = self.transition[OUTSIDE] if start else np.array([0, 0, NEVER])
            last = self.transition[:, OUTSIDE] if stop < len(scores) else np.zeros(3)
            tags[start:stop] = self._search(scores[start:stop], first, last)
        return tags

    def _search(self, scores: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[int]:
        columns = self.transition.T.tolist()
        best, back = (scores[0] + first).tolist(), []
        for row in scores[1:].tolist():
            o, b, i = best
            pointers = []
            for tag, (from_o, from_b, from_i) in enumerate(columns):
                x, y, z = o + from_o, b + from_b, i + from_i
                pointers.append(0 if x >= y and x >= z else 1 if y >= z else 2)
                best[tag] = max(x, y, z) + row[tag]
            back.append(pointers)
        tags = [int(np.argmax(best + last))]
        for pointers in reversed(back):
            tags.append(pointers[tags[-1]])
        return tags[::-1]


def _logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(features: np.ndarray, tags: np.ndarray, steps: int = 80, penalty: float = 0.1) -> TagModel:
    """Maximise the likelihood of the tags with Adam; its slopes come from forward and backward sums.

    `features` (windows x tokens x features) and `tags` (windows x tokens) are stretches of equal length.
    """
    model = TagModel(np.zeros((FEATURES, 3)), np.array([[0, 0, NEVER], [0, 0, 0], [0, 0, 0.0]]))
    model.emission[PADDING, BEGIN:] = NEVER
    values = (model.emission, model.transition)
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    gold, length = np.eye(3)[tags], tags.shape[1]
    for step in range(1, steps + 1):
        scores, move = model.potentials(features), model.transition
        ahead, behind = [scores[:, 0]], [np.zeros((len(tags), 3))]
        for at in range(1, length):
            ahead.append(_logsum(ahead[-1][:, :, None] + move, 1) + scores[:, at])
        for at in range(length - 1, 0, -1):
            behind.append(_logsum(move + (scores[:, at] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsum(ahead[-1], 1)[:, None]
        wanted = gold - np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None])
        up_emission, up_transition = -penalty * model.emission, np.zeros((3, 3))
        for tag in range(3):
            weights = np.repeat(wanted[..., tag].ravel(), features.shape[2])
            up_emission[:, tag] += np.bincount(features.ravel(), weights, FEATURES)
        for at in range(1, length):
            pair = ahead[at - 1][:, :, None] + move + (scores[:, at] + behind[at] - total)[:, None, :]
            up_transition += gold[:, at - 1].T @ gold[:, at] - np.exp(pair).sum(axis=0)
        up_emission[PADDING:] = 0
        up_transition[OUTSIDE, INSIDE] = 0
        rate = 0.2 * (1 - step / steps) + 0.005
        for at, slope in enumerate((up_emission, up_transition)):
            first[at] = 0.9 * first[at] + 0.1 * slope
            second[at] = 0.95 * second[at] + 0.05 * slope**2
            values[at][...] += rate * first[at] / (1 - 0.9**step) / (np.sqrt(second[at] / (1 - 0.95**step)) + 1e-8)
    return model


def pattern_tags(text: str, tokens: Tokens) -> np.ndarray:
    """Tags by the fixed patterns: each token that holds a part of a found value, without the name before it."""
    tags = np.zeros(len(tokens.starts), np.int8)
    for start, kind, end in pattern_spans(text, text.encode("utf-8", "replace")):
        value = ASSIGN.match(text, start).start(2) if kind == 0 else start
        tags[np.searchsorted(tokens.ends, value, side="right") : np.searchsorted(tokens.starts, end)] = BEGIN
    tags[1:][(tags[1:] > 0) & (tags[:-1] > 0)] = INSIDE
    return tags


class WindowSample:
    """Of each group of windows (secret, odd or plain token in the middle) the distinct ones with the smallest hashes."""

    def __init__(self, share: int):
        self.share = share
        self.kept: list[dict[int, tuple[list[int], list[int]]]] = [{}, {}, {}]
        self.limits = [1 << 63] * 3

    def add(self, text: str) -> None:
        tokens = tokens_of(text)
        count = len(tokens.starts)
        if not count:
            return
        tags = np.zeros(count + 2 * REACH, np.int8)
        tags[REACH:-REACH] = pattern_tags(text, tokens)
        rows = np.full((len(tags), len(WIDTHS)), PADDING)
        rows[REACH:-REACH] = tokens.features
        own = tags.astype(np.uint64)
        for column in rows.T:
            own = (own ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            own ^= own >> np.uint64(29)
        keys = np.zeros(count, np.uint64)
        for at in range(2 * REACH + 1):
            keys = (keys ^ own[at : at + count]) * np.uint64(0xBF58476D1CE4E5B9)
            keys ^= keys >> np.uint64(32)
        keys >>= np.uint64(1)
        secret = tags[REACH:-REACH] > 0
        for group, member in enumerate((secret, tokens.odd & ~secret, ~tokens.odd & ~secret)):
            found = np.flatnonzero(member & (keys < np.uint64(self.limits[group])))
            kept = self.kept[group]
            for at in found[np.argsort(keys[found])][: self.share].tolist():
                window = slice(at, at + 2 * REACH + 1)
                kept[int(keys[at])] = (rows[window].ravel().tolist(), tags[window].tolist())
            if len(kept) > 2 * self.share:
                self.kept[group] = {key: kept[key] for key in sorted(kept)[: self.share]}
                self.limits[group] = max(self.kept[group])

    def rows(self) -> list[dict]:
        return [
            {"part": part, "key": key, "features": kept[key][0], "tags": kept[key][1]}
            for part, kept in enumerate(self.kept)
            for key in sorted(kept)[: self.share]
        ]


def made_up_secret(draw: random.Random) -> tuple[str, int]:
    """A random string of a shape that credentials have, after a name at times; and where its secret part begins."""
    plain = string.ascii_letters + string.digits

    def some(low: int, high: int, letters: str = plain) -> str:
        return "".join(draw.choices(letters, k=draw.randint(low, high)))

    shape = draw.randrange(6)
    if shape == 0:  # opaque tokens
        value = some(20, 64, draw.choice([plain, string.ascii_letters, string.ascii_uppercase + string.digits]))
    elif shape == 1:  # signed tokens in parts
        value = ".".join(some(16, 60, plain + "-_") for _ in range(3))
    elif shape == 2:  # keys with a prefix
        mark = draw.choice("_-")
        value = mark.join([some(2, 5, string.ascii_lowercase), *draw.choice([[], ["live"], ["test"]]), some(20, 44)])
    elif shape == 3:  # passwords with symbols
        value = "".join(draw.sample(some(6, 12) + some(2, 5, "!#$%&*@?^~+") + some(1, 3, string.digits), k=9))
    elif shape == 4:  # passwords within addresses of services
        value = f"{some(4, 8, string.ascii_lowercase)}://{some(3, 8, string.ascii_lowercase)}:{some(10, 20)}@{some(4, 9)}:5432"
    else:  # key blocks
        lines = [some(64, 64, plain + "+/") for _ in range(draw.randint(2, 6))]
        return "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines), 28
    name = draw.choice(["", "", "pwd: ", "pass = ", "passphrase: ", "credentials: ", "Authorization: Bearer ", "key: ", "login "])
    if draw.random() < 0.2:
        return f'{name}"{value}"', len(name) + 1
    return name + value, len(name)


def made_up_reference(draw: random.Random) -> str:
    """A random string that is no plain word and no secret: an address, a date, a number, a name in code."""

    def word() -> str:
        return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 10)))

    def number(digits: int) -> str:
        return "".join(draw.choices(string.digits, k=digits))

    path = draw.choice("/-_.").join(word() for _ in range(draw.randint(1, 6)))
    return draw.choice(["", "", "see ", "on ", "id: ", "key: ", "login "]) + draw.choice(
        [
            f"https://www.{word()}.org/{number(4)}/{path}.html",
            f"https://{word()}.com/{path}?id={number(6)}&page={number(1)}",
            f"{word()}.{word()}{number(2)}@{word()}.com",
            f"/{word()}/{word()}/{path}.py",
            f"{number(4)}-{number(2)}-{number(2)}T{number(2)}:{number(2)}:{number(2)}Z",
            f"+{number(2)}-{number(3)}-{number(7)}",
            f"{number(3)}.{number(3)}.{number(1)}.{number(2)}",
            f"v{number(1)}.{number(2)}.{number(1)}-{word()}",
            f"{number(1)},{number(3)},{number(3)}.{number(2)}",
            f"{word().upper()}-{number(4)}-{number(5)}",
            "".join(word().title() for _ in range(draw.randint(2, 5))),
            "_".join(word() for _ in range(draw.randint(2, 6))),
            "_".join(word().upper() for _ in range(draw.randint(2, 4))),
            f"{word()}.{word()}({word()}={number(2)},{word()}[{number(1)}])",
            word() * draw.randint(1, 5),
            number(draw.randint(4, 20)),
            draw.choice("-=*_.#") * draw.randint(4, 80),
        ]
    )


def plant(window: np.ndarray, text: str, secret: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of a window after `text`, secret from that place on, is put behind its middle token."""
    own = tokens_of(text)
    tags = np.zeros(len(window) + len(own.starts), np.int64)
    real = np.append(window[:, 0] != PADDING, False)
    words = np.zeros(len(window), np.int64)
    for at in range(len(window)):  # a token's word is known from its neighbours only
        if real[at] and real[at + 1]:
            words[at] = window[at + 1, BEHIND - 1] - OFFSETS[BEHIND - 1]
        elif real[at] and at and real[at - 1]:
            words[at] = window[at - 1, BEHIND] - OFFSETS[BEHIND]
    middle = REACH + 1
    rows = np.concatenate([window[:middle], own.features, window[middle:]])
    near = np.concatenate([[0] * 3, words[:middle], own.words, words[middle:], [0]])
    here = np.flatnonzero(rows[:, 0] != PADDING)
    behind = here[here >= middle]
    for column, shift in zip(range(BEFORE.start, BEFORE.stop), range(3), strict=True):
        rows[behind, column] = near[behind + shift] + OFFSETS[column]
    before = here[here < len(rows) - 1]
    rows[before, BEHIND] = near[before + 4] + OFFSETS[BEHIND]
    rows[middle : middle + len(own.starts), FILE] = window[REACH, FILE]
    tags[middle : middle + len(own.starts)] = np.where(own.starts > secret, INSIDE, np.where(own.starts == secret, BEGIN, OUTSIDE))
    target = middle + min(int(np.searchsorted(own.starts, secret)), len(own.starts) - 1)
    cut = slice(target - REACH, target + REACH + 1)
    return rows[cut], tags[cut]


def learn(rows: list, planted: int = PLANTED) -> TagModel | None:
    """The model of sampled windows; None if there are none.

    So many made-up secrets, and as many harmless strings that are no plain
    words either, are planted into the windows that hold no secret.

    Each window is learned twice, once without what stands around each token, so that
    secrets are also known by their looks where no familiar name stands before them.
    """
    if not rows:
        return None
    rows = sorted(rows, key=itemgetter("part", "key"))
    tags = np.array([row["tags"] for row in rows])
    features = np.array([row["features"] for row in rows]).reshape(*tags.shape, -1)
    hosts = features[~tags.any(axis=1)]
    if len(hosts):
        draw = random.Random(11)
        made = [(*made_up_secret(draw),) if at % 2 else (made_up_reference(draw), 1 << 30) for at in range(2 * planted)]
        added = [plant(hosts[at % len(hosts)], *own) for at, own in enumerate(made)]
        features = np.concatenate([features, [own for own, _ in added]])
        tags = np.concatenate([tags, [own for _, own in added]])
    alone = features.copy()
    alone[..., CONTEXT][alone[..., CONTEXT] != PADDING] = UNKNOWN
    return train(np.concatenate([features, alone]), np.concatenate([tags, tags]))


def fit(documents: DataFrame, sample_windows: int = 3000) -> TagModel | None:
    """Learn tags from the patterns' finds in the whole table, and from made-up secrets planted into its texts.

    At most `sample_windows` short windows of tokens are used: a third around
    secrets, a third around other tokens that are no plain words (numbers,
    dates, addresses, code), and a third around plain words.  Each third is
    drawn by hash from all distinct windows of its kind, so that neither
    copies nor a file full of secrets nor their rarity can empty another.
    None is returned if no text has a word.
    """
    share = sample_windows // 3
    fields = StructType.fromDDL("part int, key long, features array<int>, tags array<int>")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        sample = WindowSample(share)
        for batch in batches:
            for part in slices(batch, "text"):
                for text in texts_of(part, "text"):
                    sample.add(text)
        yield pa.RecordBatch.from_pylist(sample.rows(), schema=to_arrow_schema(fields))

    drawn = documents.select("text").mapInArrow(draw, fields).dropDuplicates(["part", "key"])
    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return learn(drawn.withColumn("place", place).where(F.col("place") <= share).collect())


def secret_spans(text: str, model: TagModel | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all finds: those of the patterns, and what else the model finds.

    Where a pattern's find ends within a token that the model tags, as at a
    symbol in a password, the rest of the token is a find of its own.
    """
    base = pattern_spans(text, text.encode("utf-8", "replace"))
    if model is None:
        return base
    tokens = tokens_of(text)
    tags = model.decode(tokens.features)
    added: list[tuple[int, int, int]] = []
    last = -1
    for at in np.flatnonzero(tags).tolist():
        own, end = int(tokens.starts[at]), int(tokens.ends[at])
        start = max((high for low, _, high in base if low < end and own < high), default=own)
        if any(map(str.isalnum, text[start:end])):
            if tags[at] == INSIDE and last == at - 1 and start == own:
                start = added.pop()[0]
            added.append((start, 3, end))
            last = at
    return sorted(base + added)


def scan(documents: DataFrame, model: TagModel | None, output: str = "secrets") -> DataFrame:
    """`documents` with a struct `output`: the `spans` of secrets and the text with each secret `redacted`.

    A span has a kind, a start and an end (exclusive) in code points.  A NULL
    text has no spans and stays NULL; without a model only the patterns look.
    """

    def start():
        def look(text: str) -> dict:
            spans = secret_spans(text, model)
            clean, done = [], 0
            for start, _, end in spans:
                if start >= done:
                    clean += [text[done:start], PLACEHOLDER]
                done = max(done, end)
            return {
                "spans": [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans],
                "redacted": "".join([*clean, text[done:]]) if spans else None,
            }

        return lambda texts: [look(text) for text in texts]

    fields = StructType.fromDDL("spans array<struct<kind: string, start: int, end: int>>, redacted string")
    found = add_struct(documents, "text", output, fields, start)
    return found.withColumn(output, F.col(output).withField("redacted", F.coalesce(f"{output}.redacted", "text")))
