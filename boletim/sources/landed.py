"""Raw exam files in the landing zone: checksums, ZIP and CSV parsing, layout checks.

The landing zone is a DataFrame with one row per file and its bytes
(`path`, `content`, ...), as `spark.read.format("binaryFile")` or a
stream of new files gives it.  Checksums are computed by Spark's `sha2`
on the bytes.  Unpacking and CSV parsing run in `mapInArrow`: each task
takes whole files (archives cannot be split), reads each CSV as a stream
with the standard library, and yields rows in bounded batches, so a small
archive of a huge table needs no more memory than any other.

A delivery's CSV has a header line; the separator is `;` when the header
contains one, else `,`; the bytes decode as UTF-8 when valid, else as
ISO-8859-1; fields are quoted with `"` and inner quotes doubled.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from io import TextIOWrapper
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from boletim.functions.shipping import ship_with_tasks

# Columns of a raw exam delivery, in the declared layout's order.
EXAM_LAYOUT: tuple[str, ...] = (
    "NU_INSCRICAO",
    "CO_MUNICIPIO_INSCRICAO",
    "CO_MUNICIPIO_PROVA",
    "NO_MUNICIPIO_PROVA",
    "SG_UF_PROVA",
    "TP_SEXO",
    "NU_IDADE",
    "TP_ST_CONCLUSAO",
    "CO_ESCOLA",
    "NU_NOTA_CN",
    "NU_NOTA_CH",
    "NU_NOTA_LC",
    "NU_NOTA_MT",
    "NU_NOTA_REDACAO",
    "SOCIO_RENDA",
    "SOCIO_ESCOLARIDADE",
)

BATCH_ROWS = 10_000

ship_with_tasks(__name__)


# ---------------------------------------------------------------------------
# Small per-file helpers (run inside tasks)
# ---------------------------------------------------------------------------


# Damaged, truncated, encrypted or oddly compressed archives and members.
ZIP_ERRORS = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError)

BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class LandedCsv:
    """One CSV of a landed file, read as a stream however large it is unpacked.

    `member` is its name in an archive, or None for a plain CSV.
    """

    member: str | None
    open: Callable[[], BinaryIO]
    encoding: str

    def lines(self) -> TextIOWrapper:
        return TextIOWrapper(self.open(), encoding=self.encoding, newline="")


def _encoding(opened: Callable[[], BinaryIO]) -> str | None:
    """UTF-8 when all bytes are valid UTF-8, else ISO-8859-1; None when they cannot be read to the end."""
    decoder = getincrementaldecoder("utf-8")()
    encoding = "UTF-8"
    try:
        with opened() as stream:
            while block := stream.read(BLOCK_BYTES):
                if encoding == "UTF-8":
                    try:
                        decoder.decode(block)
                    except UnicodeDecodeError:
                        encoding = "ISO-8859-1"
        if encoding == "UTF-8":
            decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "ISO-8859-1"
    except ZIP_ERRORS:
        return None
    return encoding


def csvs_of(path: str, content: bytes, zip_members: bool = True) -> Iterator[tuple[str | None, LandedCsv | None]]:
    """(member name, CSV) of each CSV in a landed file; the CSV is None for what cannot be read.

    The name is None for a plain CSV, and for a whole file that is neither
    a CSV nor an archive that opens.  A `.zip` yields its members whose names
    end in `.csv` (case ignored); a damaged member does not hide the others.
    """
    lower = path.lower()
    if lower.endswith(".csv"):
        opened = partial(io.BytesIO, content)
        yield None, LandedCsv(None, opened, _encoding(opened))
    elif lower.endswith(".zip") and zip_members:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except ZIP_ERRORS:
            yield None, None
            return
        for entry in archive.infolist():
            if entry.filename.lower().endswith(".csv"):
                opened = partial(archive.open, entry)
                encoding = _encoding(opened)
                yield entry.filename, encoding and LandedCsv(entry.filename, opened, encoding)
    elif not lower.endswith(".zip"):
        yield None, None


def readable_csvs(path: str, content: bytes, zip_members: bool = True) -> Iterator[LandedCsv]:
    """The CSVs of a landed file that can be read, as `csvs_of` gives them."""
    return (found for _, found in csvs_of(path, content, zip_members) if found)


def read_header(lines: TextIOWrapper) -> tuple[str, list[str]]:
    """Separator and names of the header line, which ends at the first line feed."""
    first = ""
    while line := lines.readline():
        first += line
        if line.endswith("\n"):
            break
    first = first.rstrip("\r\n")
    sep = ";" if ";" in first else ","
    return sep, next(csv.reader([first], delimiter=sep, quotechar='"', doublequote=True), [])


def data_rows(lines: TextIOWrapper, sep: str) -> Iterator[list[str]]:
    """The fields of each non-empty line after the header."""
    csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
    reader = csv.reader(lines, delimiter=sep, quotechar='"', doublequote=True)
    return (r for r in reader if r and not (len(r) == 1 and r[0].strip() == ""))


# ---------------------------------------------------------------------------
# Spark operators
# ---------------------------------------------------------------------------


def file_base_name(path_col: F.Column) -> F.Column:
    return F.element_at(F.split(path_col, "/"), -1)


def verify_checksums(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Status of every landed file and of every manifest row that matches no file.

    A manifest row matches a file when its name equals the path, or equals
    the last path segment and no other landed path has that segment; a
    full-path match wins.  Status: `ok` (digests equal, case ignored),
    `mismatch`, `unlisted` (no manifest row) or `missing` (no file).
    """
    length = F.col("length") if "length" in landed.columns else F.length("content").cast("long")
    files = landed.select(
        "path",
        length.alias("length"),
        F.sha2(F.col("content"), 256).alias("actual_sha256"),
        file_base_name(F.col("path")).alias("_base"),
    )
    unique_bases = files.groupBy("_base").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("_base")
    m = manifest.select(
        F.col("file_name"), F.col("sha256").alias("listed_sha256"), "size_bytes"
    )
    by_path = m.join(files.select("path"), m.file_name == files.path, "inner").select(
        "file_name", "path", F.lit(0).alias("_pref")
    )
    by_base = (
        m.join(unique_bases, m.file_name == unique_bases._base, "inner")
        .join(files.select("path", "_base"), "_base")
        .select("file_name", "path", F.lit(1).alias("_pref"))
    )
    pairs = by_path.unionByName(by_base)
    best = pairs.groupBy("path").agg(F.min(F.struct("_pref", "file_name")).alias("_m")).select(
        "path", F.col("_m.file_name").alias("file_name")
    )
    listed = files.join(best, "path", "left").join(m, "file_name", "left")
    status = (
        F.when(F.col("file_name").isNull(), "unlisted")
        .when(F.lower("listed_sha256") == F.col("actual_sha256"), "ok")
        .otherwise("mismatch")
    )
    landed_rows = listed.select(
        "path",
        status.alias("status"),
        "listed_sha256",
        "actual_sha256",
        "length",
        F.when(F.col("file_name").isNotNull(), F.col("size_bytes")).alias("size_bytes"),
    )
    matched_names = pairs.select("file_name").distinct()
    missing = m.join(matched_names, "file_name", "left_anti").select(
        F.col("file_name").alias("path"),
        F.lit("missing").alias("status"),
        "listed_sha256",
        F.lit(None).cast("string").alias("actual_sha256"),
        F.lit(None).cast("long").alias("length"),
        "size_bytes",
    )
    return landed_rows.unionByName(missing)


def parse_landed(
    landed: DataFrame,
    columns: Sequence[str] = EXAM_LAYOUT,
    zip_members: bool = True,
    aliases: Mapping[str, Sequence[str]] | None = None,
    required: Sequence[str] = (),
    keep_empty: Sequence[str] = (),
) -> DataFrame:
    """One row per data line of every CSV in the landed files, fields bound by header name.

    Output: path, member (NULL for a plain CSV), line_no (1 for the first
    data line of each CSV), then `columns` as strings; an empty field or a
    column the file lacks is NULL, and a short line has NULL in its
    missing fields.  Files that cannot be opened yield no rows.

    `aliases` lists the header names of a column, the first one present in
    a CSV being used for all its lines.  A CSV that lacks a column of
    `required` yields no rows.  Empty fields of `keep_empty` stay empty text,
    to tell them from a column that the file lacks.

    CSVs are unpacked, decoded and parsed as streams: a task holds a file as
    it landed and BATCH_ROWS parsed lines.
    """
    cols = list(columns)
    names = ["path", "member", "line_no", *cols]
    choices = [(aliases or {}).get(c, (c,)) for c in cols]
    empties = ["" if c in keep_empty else None for c in cols]
    needed = [cols.index(c) for c in required]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * len(cols)]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[list] = []
        for path, content in ((r["path"].as_py(), r["content"].as_py()) for batch in batches for r in batch.to_struct_array()):
            for found in readable_csvs(path, content, zip_members):
                with found.lines() as lines:
                    sep, header = read_header(lines)
                    index = {name: i for i, name in enumerate(header)}
                    picks = [next((index[n] for n in names if n in index), None) for names in choices]
                    if any(picks[i] is None for i in needed):
                        continue
                    fields = [(len(header) if i is None else i, empty) for i, empty in zip(picks, empties, strict=True)]
                    lacking = [i is None for i in picks]
                    for line_no, rec in enumerate(data_rows(lines, sep), start=1):
                        size = len(rec)
                        values = [
                            None if absent else (rec[i] or empty) if i < size else empty
                            for (i, empty), absent in zip(fields, lacking, strict=True)
                        ]
                        out.append([path, found.member, line_no, *values])
                        if len(out) >= BATCH_ROWS:
                            yield batch_of(out)
                            out = []
        if out:
            yield batch_of(out)

    schema = StructType([StructField(n, LongType() if n == "line_no" else StringType()) for n in names])
    return landed.select("path", "content").mapInArrow(parse, schema)


def year_from_path(path_col: F.Column, kind: str = "exam") -> F.Column:
    """The integer of the path segment after the one that names the kind of delivery."""
    return F.regexp_extract(path_col, rf"(?:^|/){kind}/([0-9]+)(?:/|$)", 1).try_cast("int")


LAYOUT_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("member", StringType()),
        StructField("separator", StringType()),
        StructField("encoding", StringType()),
        StructField("header", ArrayType(StringType())),
        StructField("data_lines", LongType()),
    ]
)


def _filled_lines(lines: TextIOWrapper) -> int:
    """How many lines, which end at line feeds only, hold more than white space."""
    count, filled = 0, False
    for line in lines:
        filled = filled or line.strip() != ""
        if line.endswith("\n"):
            count, filled = count + filled, False
    return count + filled


def layout_check(landed: DataFrame, declared: Sequence[str] = EXAM_LAYOUT) -> DataFrame:
    """Header of every landed CSV against the declared layout.

    Python reads only the header and counts non-empty lines per CSV; the
    comparison with the declared layout is done with Spark array functions.
    """

    def headers(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for found in readable_csvs(path, bytes(content)):
                    with found.lines() as lines:
                        sep, header = read_header(lines)
                        count = _filled_lines(lines)
                    out.append([path, found.member, sep, found.encoding, header, count])
            yield pd.DataFrame(out, columns=LAYOUT_SCHEMA.fieldNames())

    found = landed.select("path", "content").mapInPandas(headers, LAYOUT_SCHEMA)
    layout = F.array(*[F.lit(c) for c in declared])
    return found.select(
        "path",
        "member",
        "separator",
        "encoding",
        "header",
        F.array_except(layout, F.col("header")).alias("missing"),
        F.array_except(F.col("header"), layout).alias("extra"),
        (F.col("header") == layout).alias("same_order"),
        "data_lines",
    )


def unreadable_files(landed: DataFrame) -> DataFrame:
    """Landed files that cannot be read, in whole (NULL member) or for one CSV member of an archive."""

    def check(batches):
        import pandas as pd

        for pdf in batches:
            files = zip(pdf["path"], pdf["content"], strict=True)
            bad = [(path, name) for path, content in files for name, found in csvs_of(path, bytes(content)) if not found]
            yield pd.DataFrame(bad, columns=["path", "member"], dtype=object)

    return landed.select("path", "content").mapInPandas(check, "path string, member string")
