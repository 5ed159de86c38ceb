"""Search over an index of three-letter lists instead of all names.

Every place of a folded name begins a gram of three characters, and the list
of a gram holds the entities whose names have it.  A name that holds the
searched text also holds the text's grams, so one list, the shortest, has all
matches; shorter texts are the beginning of a gram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions import fold_text
from boletim.operators.explore import first_matches

GRAM = 3
# Fills the last grams of a name; folded names hold no line feeds.
END = "\n"


def _initial(gram: Column) -> Column:
    """The folder of a gram: its first character in hexadecimal, safe in any path."""
    return F.hex(F.encode(F.substring(gram, 1, 1), "utf-8"))


def write_search_index(entities: DataFrame, path: str) -> None:
    """Write the lists of all `searchable_entities`: `path/lists`, and their lengths in `path/lengths`.

    Lists are sorted, in one folder for each first character, so a reader
    skips all others.  A school's whole code has a list of its own.
    """
    padded = F.concat(F.coalesce("folded", F.lit("")), F.lit(END * GRAM))
    starts = F.sequence(F.lit(1), F.greatest(F.length("folded"), F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda i: padded.substr(i, F.lit(GRAM))))
    names = F.when(F.col("folded").isNotNull(), grams)
    codes = F.when(F.col("entity_type") == "escola", F.array("code"))
    none = F.array().cast("array<string>")
    lists = entities.select("*", F.explode(F.concat(F.coalesce(names, none), F.coalesce(codes, none))).alias("gram"))
    (
        lists.where(F.col("gram").isNotNull())
        .withColumn("initial", _initial(F.col("gram")))
        .hint("rebalance", "initial")
        .sortWithinPartitions("initial", "gram")
        .write.partitionBy("initial")
        .parquet(f"{path}/lists")
    )
    written = entities.sparkSession.read.parquet(f"{path}/lists")
    written.groupBy("gram").agg(F.count(F.lit(1)).alias("entities")).write.parquet(f"{path}/lengths")


def indexed_search(spark: SparkSession, path: str, text: str, k: int = 10) -> DataFrame:
    """The same matches as `search_entities`, read from the lists that can hold them."""
    needle = spark.range(1).select(fold_text(F.lit(text))).first()[0]
    lists = spark.read.schema(
        "entity_type string, code string, name string, folded string, gram string, initial string"
    ).parquet(f"{path}/lists")
    if not needle:
        return first_matches(lists.dropDuplicates(["entity_type", "code", "name"]), text, k)

    def of(prefix: str) -> Column:
        return F.col("initial") == prefix[0].encode().hex().upper()

    if len(needle) < GRAM:
        chosen = of(needle) & F.col("gram").startswith(needle)
    else:
        grams = [needle[i : i + GRAM] for i in range(len(needle) - GRAM + 1)]
        lengths = {r["gram"]: r["entities"] for r in spark.read.parquet(f"{path}/lengths").where(F.col("gram").isin(grams)).collect()}
        shortest = min(grams, key=lambda gram: lengths.get(gram, 0))
        chosen = (of(shortest) & (F.col("gram") == shortest)) | (of(needle) & (F.col("gram") == needle))
    return first_matches(lists.where(chosen).dropDuplicates(["entity_type", "code", "name"]), text, k)
