"""Conversations from differently shaped sources in one training format.

The nested field paths of a source's schema are hashed, and the hash selects a
declarative mapping from that layout to canonical turns (role and text).  A
template then marks the turns and escapes its own control strings inside them,
so the format can be read back exactly.  A loss mask covers the assistant's words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout needs, and the SQL expression that makes an array of turns from them."""

    paths: tuple[str, ...]
    turns: str


LAYOUTS = (
    Layout(("turn", "role", "text"), "array(struct(cast(turn as long) as position, role, text))"),
    Layout(
        ("messages[].role", "messages[].content"),
        "transform(messages, (m, i) -> struct(cast(i as long) as position, m.role as role, m.content as text))",
    ),
    Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, (m, i) -> struct(cast(i as long) as position,"
        " case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ),
    Layout(
        ("instruction", "input", "output"),
        "array(struct(0L as position, 'user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text),"
        " struct(1L as position, 'assistant' as role, output as text))",
    ),
    Layout(
        ("prompt", "completion"),
        "array(struct(0L as position, 'user' as role, prompt as text),"
        " struct(1L as position, 'assistant' as role, completion as text))",
    ),
    Layout(
        ("system", "instruction", "input", "output", "history[][]"),
        "filter(concat(array(struct(-1L as position, 'system' as role, system as text)),"
        " flatten(transform(coalesce(history, array()), (pair, i) -> array("
        "struct(2L * i as position, 'user' as role, pair[0] as text), struct(2L * i + 1 as position, 'assistant' as role, pair[1] as text)))),"
        " array(struct(2L * coalesce(size(history), 0) as position, 'user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text),"
        " struct(2L * coalesce(size(history), 0) + 1 as position, 'assistant' as role, output as text))),"
        " turn -> turn.role != 'system' or turn.text != '')",
    ),
    Layout(
        ("prompt", "response"),
        "array(struct(0L as position, 'user' as role, prompt as text),"
        " struct(1L as position, 'assistant' as role, response as text))",
    ),
)

# Columns that hold parts of conversations in other sources; they have a mapping only where one names them.
OTHER_TURN_COLUMNS = ("system", "history", "context", "question", "answer", "query", "chosen", "rejected", "dialogue", "turns")

OPEN, CLOSE = "<turn ", "</turn>\n"
TRAINED_ROLE = "assistant"
# A backslash goes before each of these inside a text; in a role also before ">".
CONTROL = r"\\|</?turn"
_HEADER = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def field_paths(kind: T.DataType, prefix: str = "") -> Iterator[str]:
    """Paths of all plain fields, with [] for the elements of an array."""
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{prefix}[]")
    else:
        yield prefix


def layout_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def _column(path: str) -> str:
    return re.split(r"[.\[]", path)[0]


BY_FINGERPRINT = {layout_fingerprint(layout.paths): layout for layout in LAYOUTS}
TURN_COLUMNS = {_column(path) for layout in LAYOUTS for path in layout.paths}.union(OTHER_TURN_COLUMNS)


def layout_of(schema: T.StructType) -> Layout:
    """The mapping for the fingerprint of all fields that hold parts of a conversation.

    Columns of other names are no part of it.  A source with a conversation
    field that its mapping would lose has another fingerprint, and is refused.
    """
    paths = [path for path in field_paths(schema) if _column(path) in TURN_COLUMNS]
    layout = BY_FINGERPRINT.get(layout_fingerprint(paths))
    if layout is None:
        raise ValueError(f"no mapping for a source with the conversation fields {sorted(paths)}")
    return layout


def canonical_turns(sources: Iterable[DataFrame]) -> DataFrame:
    """(conv_id, position, role, text) from sources of any known layout, each with a conv_id."""
    parts = [
        source.select("conv_id", F.inline(F.expr(layout_of(source.schema).turns)))
        .select("conv_id", "position", F.col("role").cast("string"), F.col("text").cast("string"))
        for source in sources
    ]
    return reduce(DataFrame.unionAll, parts)


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, formatted, loss_start, loss_end): the formatted conversation, one row for each turn.

    The rows of a conversation, ordered by position, then `formatted`, and put
    together, are its training text.  NULL roles and texts count as empty; NULL
    positions come first; repeated rows stay.  The loss span, in code points of
    `formatted`, covers the text of the assistant and is empty for others.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(OPEN), F.regexp_replace(role, CONTROL + "|>", r"\\$0"), F.lit(">\n"))
    body = F.regexp_replace(text, CONTROL, r"\\$0")
    start = F.length(header)
    return turns.select(
        "conv_id",
        "position",
        F.concat(header, body, F.lit(CLOSE)).alias("formatted"),
        start.alias("loss_start"),
        F.when(role == TRAINED_ROLE, start + F.length(body)).otherwise(start).alias("loss_end"),
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    header = _HEADER.match(formatted)
    return unescape(header[1]), unescape(formatted[header.end() : -len(CLOSE)])


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back; one row of counts and digests for each.

    `turns_sha256` covers role and text of every turn, each followed by a line
    feed; `loss_sha256` the unescaped text under the loss mask.  The turns of a
    conversation are streamed in order, so its length needs no memory.
    """
    kind = formatted.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", kind)]).add("n_turns", "long").add("turns_sha256", "string")
    schema = schema.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        begun = False
        current = None
        turns = chars = loss = 0
        all_text, loss_text = hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for key, text, start, end in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if begun and key != current:
                    done.append((current, turns, all_text.hexdigest(), loss, loss_text.hexdigest(), chars))
                if not begun or key != current:
                    begun, current, turns, chars, loss = True, key, 0, 0, 0
                    all_text, loss_text = hashlib.sha256(), hashlib.sha256()
                role, words = read_turn(text)
                all_text.update(f"{role}\n{words}\n".encode("utf-8", "replace"))
                learned = unescape(text[start:end])
                loss_text.update(learned.encode("utf-8", "replace"))
                turns, chars, loss = turns + 1, chars + len(text), loss + len(learned)
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in done], arrow)
        if begun:
            last = (current, turns, all_text.hexdigest(), loss, loss_text.hexdigest(), chars)
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, last, strict=True))], arrow)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(run, schema)
    )
