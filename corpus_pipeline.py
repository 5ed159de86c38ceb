"""The corpus pipeline: from raw documents to token ids, one written table for each stage.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps, with all their columns; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm import benchmark_index, byte_pairs, quality_rules, secret_scan, simhash
from boletim.sources.storage import run_folder
from boletim.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    model = quality_rules.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs, model, output="__rules").where("__rules.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))


def _with_text(found: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of `docs` with another text, and its characters counted anew."""
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        counted = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", counted)
    return found.select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which benchmark passages make up at least a twentieth, and the passages from the others.

    Documents without a passage, NULL and empty texts among them, stay as they are.
    """
    found = benchmark_index.find_passages(docs, read_table(spark, sf_dir, "benchmark"), output="__benchmark")
    kept = found.where("not __benchmark.contaminated")
    return _with_text(kept, benchmark_index.without_spans("text", "__benchmark.spans"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder, and count the characters anew."""
    return _with_text(secret_scan.scan(docs, secret_scan.fit(docs), output="__secrets"), F.col("__secrets.redacted"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text (`ids.tokens`) and their number (`ids.n_tokens`).

    NULL and empty texts have none.  Where the documents have a column `ids` of
    their own, the new one is called `token_ids`, and so on.
    """
    output = "ids"
    while output in docs.columns:
        output = f"token_{output}"
    return byte_pairs.encode(docs, byte_pairs.read_ranks(byte_pairs.rank_file()), output)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's table is written and read back."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
