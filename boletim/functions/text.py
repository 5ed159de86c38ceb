"""Accent- and case-insensitive text matching for the search boxes.

Spark has no Unicode normalisation function, so the fold is built once,
at plan time, as `translate` tables generated from the Unicode database:
every character whose canonical decomposition is one base character plus
combining marks maps to that base character, and combining marks map to
nothing.  The few scripts whose characters decompose into several letters
take one more step, which other texts skip.  The result is the same as
decomposing and dropping the marks, but it runs inside the JVM with no
Python per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, tuple[str, ...]]:
    """Characters to replace or drop and their targets; characters that become several letters, and those by place."""
    single: dict[str, str] = {}
    dropped: list[str] = []
    several: dict[str, list[str]] = {}
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        bases = [d for d in decomposed if not unicodedata.combining(d)]
        if decomposed != ch and len(bases) == 1:
            single[ch] = bases[0]
        elif len(bases) > 1:
            several[ch] = bases
    # translate() deletes characters of the source that have no target,
    # so combining marks, and characters without a further letter, go last.
    by_length = sorted(several, key=lambda ch: -len(several[ch]))
    letters = zip_longest(*[several[ch] for ch in by_length], fillvalue="")
    return "".join(single) + "".join(dropped), "".join(single.values()), "".join(by_length), tuple(map("".join, letters))


def _any_of(characters: str) -> str:
    """A pattern for one of the characters, with neighbours in Unicode joined to ranges."""
    ranges: list[list[str]] = []
    for ch in sorted(characters):
        if ranges and ord(ch) == ord(ranges[-1][1]) + 1:
            ranges[-1][1] = ch
        else:
            ranges.append([ch, ch])
    return "[" + "".join(f"{first}-{last}" for first, last in ranges) + "]"


def fold_text(c: str | Column) -> Column:
    """Decompose accents away, lower-case, collapse white space runs, trim."""
    col = F.col(c) if isinstance(c, str) else c
    source, target, several, letters = _fold_tables()
    text = col.cast("string")
    found = F.lit(_any_of(several))
    spread = F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)),
        lambda ch: F.when(F.regexp_like(ch, found), F.concat(*[F.translate(ch, several, part) for part in letters])).otherwise(ch),
    )
    text = F.when(F.regexp_like(text, found), F.array_join(spread, "")).otherwise(text)
    lowered = F.lower(F.translate(text, source, target))
    return F.trim(F.regexp_replace(lowered, r"(?U)\s+", " "))


def fold_python(text: str | None) -> str | None:
    """The same fold in plain Python, for checking small inputs."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())
