"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "exam_results",
    "school_census",
    "municipality_map",
    "board_grants",
    "report_access_log",
    "landed_files",
    "file_manifest",
    "school_locations",
    "intervention_costs",
    "pipeline_steps",
    "saved_views",
    "erasure_requests",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _key(v):
    """A sort key that is insensitive to float noise."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.4e}"
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return f"{float(v):.4e}"
    return v


def _close(a, b, rel) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    numeric = (float, int)
    if isinstance(a, numeric) and isinstance(b, numeric) and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, str):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def sorted_rows(rows):
    return sorted(rows, key=lambda r: repr(tuple(_key(v) for v in r)))


def assert_same_rows(df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame and the DuckDB statement give the same rows and columns."""
    names, expected = duckdb_rows(sql, data_dir)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a, b = sorted_rows(got), sorted_rows(expected)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ; first (spark, duckdb): {bad[:3]}")
