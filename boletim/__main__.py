"""Run one job over a folder of landing tables, or load CSV deliveries, from the command line.

    python -m boletim JOB DATA_DIR [--ano Y] [--municipio CODE] ... [--output PATH] [--show N]
    python -m boletim load-csv EXAM_CSV CENSUS_CSV OUTPUT [--ano Y] [--municipios CODE ...] [--sep S] [--encoding E]

With `--output` a job's result is written there as Parquet; otherwise the
first rows are printed.  `load-csv` adds the deliveries to the school-year
mart at OUTPUT and says how many rows it read and wrote.  Submit the same module with `spark-submit` to run
on a cluster; the session's `spark.checkpoint.dir` must name a folder all
executors share.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from boletim.plans import dashboard, follow_up, governance, ingest, marts, publish, streams

MODULES = (marts, dashboard, follow_up, publish, governance, ingest, streams)

# Job parameters that can be set from the command line, and what they mean there.
PARAMETERS = {
    "years": "years to load, for jobs that build a mart",
    "municipios": "municipality codes to load, for jobs that build a mart",
    "salt_file": "file whose single line is the secret salt, for jobs that hash candidate ids",
    "ano": "the year of a report",
    "municipio": "the municipality code of a report",
    "rede": "the network of a report: federal, estadual, municipal or privada",
    "escola": "the school code of a report",
    "published": "a published profile to read, instead of publishing one first",
    "target": "a lasting table to merge into",
    "history": "a lasting load history to add to",
    "access_log": "a lasting access log to add to",
}
MANY, NUMBERS = ("years", "municipios"), ("years", "ano")


def load_csv(argv: list[str]) -> int:
    """Load exam and census CSV deliveries into the partitioned mart."""
    parser = argparse.ArgumentParser(prog="python -m boletim load-csv", description=load_csv.__doc__)
    parser.add_argument("exam", help="exam CSV file, folder or pattern")
    parser.add_argument("census", help="census CSV file, folder or pattern")
    parser.add_argument("output", help="folder of the mart; only loaded years and municipalities are replaced")
    parser.add_argument("--ano", type=int, help="year of the deliveries, if they have no column for it")
    parser.add_argument("--municipios", nargs="+", help="municipality codes to load, by default all")
    parser.add_argument("--sep", default=",")
    parser.add_argument("--encoding", default="UTF-8")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("boletim-load-csv").getOrCreate()
    counts: dict[str, int] = {}
    mart = marts.etl_end_to_end(
        spark, args.exam, args.census, args.output, None, args.municipios, args.ano, args.sep, args.encoding, counts
    )
    print(f"read {counts['exam']} exam rows and {counts['census']} census rows; the loaded part of the mart has {mart.count()}")
    return 0


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and returns in ("DataFrame", DataFrame):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load-csv"]:
        return load_csv(argv[1:])
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m boletim", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    for name, meaning in PARAMETERS.items():
        kind = int if name in NUMBERS else str
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, nargs="+" if name in MANY else None, help=meaning)
    args = parser.parse_args(argv)
    chosen = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    unknown = chosen.keys() - inspect.signature(available[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"boletim-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **chosen)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
