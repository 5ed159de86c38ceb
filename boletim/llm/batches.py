"""Running Python over the texts of a table in bounded Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one slice hold about `limit` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, with an empty text for NULL."""
    return ["" if text is None else text for text in batch.column(column).to_pylist()]


def add_struct(
    frame: DataFrame,
    text: str,
    output: str,
    fields: T.StructType,
    start: Callable[[], Callable[[list[str]], list[dict]]],
) -> DataFrame:
    """`frame` with one more column `output`, a struct computed from each text.

    `start` runs once in each task and returns the function that turns a list
    of texts into a list of structs.  All other columns pass through as they
    are; a column that is already called `output` is replaced.
    """
    kept = frame.drop(output)
    schema = T.StructType([*kept.schema.fields, T.StructField(output, fields, True)])
    names = [*kept.columns, output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(fields)
        compute = start()
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(compute(texts_of(part, text)), type=kind)
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=names)

    return kept.mapInArrow(run, schema)


def kept_in_worker(name: str, key: Any, make: Callable[[], Any]) -> Any:
    """What `make` returned for `name` and `key` in an earlier task of this Python worker, or else returns now.

    Variables of modules that are shipped with tasks begin anew in each task,
    so such objects are held by a module that exists only in the worker.  One
    object is kept for each name.
    """
    kept = vars(sys.modules.setdefault("boletim_kept_in_worker", ModuleType("boletim_kept_in_worker")))
    if name not in kept or kept[name][0] != key:
        kept[name] = key, make()
    return kept[name][1]


def in_fold(column: str, fold: int, folds: int):
    """True for rows whose CRC-32 of the id, written as text, leaves the remainder `fold`."""
    crc = F.crc32(F.col(column).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def first_by_hash(frame: DataFrame, column: str, rows: int) -> DataFrame:
    """A repeatable sample of at most `rows` rows: those whose ids have the smallest hashes."""
    return frame.orderBy(F.xxhash64(column), column).limit(rows)
