"""Corpus jobs over a folder of tables: each applies one operator to the whole table it is meant for."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.shipping import ship_with_tasks
from boletim.llm import (
    benchmark_index,
    byte_network,
    byte_pairs,
    centroids,
    language_id,
    quality_rules,
    repeated_text,
    secret_scan,
    simhash,
    source_divergence,
    token_counts,
    token_files,
)
from boletim.llm.batches import in_fold
from boletim.sources.tables import read_table

ship_with_tasks(__name__)

HELD_OUT_FOLD, FOLDS = 2, 4
GOOD_QUALITY = 0.7
CONTEXT_TOKENS = 1024


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's words, and whether the quality rules keep it."""
    documents = _documents(spark, data_dir)
    model = quality_rules.fit(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.judge(documents, model).select("doc_id", "rules.*")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary, decode it, and give digests of both."""
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    return byte_pairs.round_trip(_documents(spark, data_dir), ranks).select("doc_id", "digest.*")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans as kind:start:end."""
    documents = _documents(spark, data_dir)
    found = secret_scan.scan(documents, secret_scan.fit(documents)).select("doc_id", "secrets.spans")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files in order of doc_id, and read the files back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.token_file_folder(spark)
    encoder = token_files.library_encoder(tokenizer)
    token_files.write_token_files(_documents(spark, data_dir), encoder, 50_257, folder)

    def checksum(ids: np.ndarray) -> dict:
        return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}

    found = token_files.read_token_files(spark, folder, "check", "ids_crc32 long", checksum)
    return found.select("doc_id", "start", "n_tokens", "check.ids_crc32")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether it counts as contaminated."""
    found = benchmark_index.find_passages(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        "benchmark.contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document by a byte-level network; one fold of documents is held out."""
    documents = _documents(spark, data_dir).withColumn("held_out", in_fold("doc_id", HELD_OUT_FOLD, FOLDS))
    network = byte_network.fit(documents.where("not held_out"), read_table(spark, data_dir, "labels"))
    found = byte_network.score(documents, network).select("doc_id", "held_out", "quality.score")
    return found.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; one fold of documents is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", in_fold("doc_id", HELD_OUT_FOLD, FOLDS))
    model = language_id.fit(documents.where("not held_out"))
    found = language_id.identify(documents.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all strings of 200 bytes that repeat anywhere are cut out."""
    return repeated_text.cut_repeats(_documents(spark, data_dir)).drop("kept")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the terms that set each one apart."""
    return source_divergence.divergences(read_table(spark, data_dir, "documents"))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context."""
    merges = token_counts.read_merges(token_counts.vocabulary_file())
    found = token_counts.count_tokens(_documents(spark, data_dir), merges).select("doc_id", "tokens.*")
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the nearest of 16 centroids, after three rounds."""
    return centroids.cluster(read_table(spark, data_dir, "embeddings"))
