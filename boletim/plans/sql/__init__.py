"""Reference SQL for the jobs, in DuckDB's dialect, over the landing tables as views.

Each `<job>.sql` file states what the job of that name returns, written
independently of the Spark code so tests can compare the two.  A file
either is a full statement, or (when its first line is `-- shared`) a
continuation of the common definitions in `shared.sql`: counting rows,
the current census and the school-year profile.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference statement of job `name`."""
    body = _read(name)
    if body.startswith("-- shared"):
        return _read("shared") + "\n" + body
    return body


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files(__package__).iterdir()
    return sorted(
        f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "shared.sql"
    )
