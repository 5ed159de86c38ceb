"""Reading raw CSV deliveries and writing CSV exports.

Deliveries are read with Spark's splittable CSV reader: a header line,
`"` as quote and escape, single-line records.  Separator and encoding
are options because older deliveries use `;` and ISO-8859-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    header: bool = True,
    infer_schema: bool = False,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a file, folder or glob of CSV files.

    Without a schema every column is a string.  With a schema, fields bind
    by position and a header that disagrees with the schema is an error.
    With `infer_schema`, Spark makes an extra pass to guess types (codes
    like `001` then lose their leading zeros).
    """
    reader = (
        spark.read.option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("sep", sep)
        .option("encoding", encoding)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def observe_row_count(df: DataFrame, name: str = "rows_read"):
    """Attach a row counter that is filled when the pipeline runs.

    Returns the observed DataFrame and the Observation; read
    `observation.get[name]` after the first action.  Counting this way costs
    no extra scan, at any size.
    """
    from pyspark.sql import Observation

    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias(name)), observation


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, RFC 4180 quoting, NULL as an empty field, UTF-8.

    Doubles are written with full precision.  `single_file` gathers the
    rows into one file and is meant for small, bounded outputs such as a
    top-k plan; large exports keep one file per partition.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv` with its declared column types.

    An empty field is NULL and a quoted empty field is empty text: only the
    reader's own mark for an empty field, a character that texts do not hold,
    counts as NULL.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )
