"""The corpus operators applied to the tables of a data folder, each a function ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm import (benchmark_overlap, fingerprints, license_scan, main_text, near_duplicates, sharding, source_mix, token_counts,
                         token_files, toxicity, url_filter)

SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (3, 1, 2)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(spark, _read(spark, data_dir, "documents"), SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pieces of every document by greedy longest match."""
    return token_counts.count_pieces(spark, _read(spark, data_dir, "documents"), tokenizer_path()).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each page's URL, by rules and, where none fits, by the character models."""
    return url_filter.filter_urls(spark, _read(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids stand in the written files, with their checksum."""
    return token_files.encode_and_read_back(spark, _read(spark, data_dir, "documents"), tokenizer_path(), END_ID)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive fingerprints of every document and of an edited form of it."""
    return fingerprints.compare_with_edits(spark, _read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the fifth of them that is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score_toxicity(spark, docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return benchmark_overlap.find_benchmark_overlaps(
        spark, _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(spark, _read(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for it."""
    found = near_duplicates.near_duplicates(spark, _read(spark, data_dir, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def source_weights(sources: list[str | None]) -> list[int]:
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = source_mix.mix_sources(spark, _read(spark, data_dir, "documents"), source_weights, share=1.5, max_epochs=2)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes, and where it names them."""
    found = license_scan.find_licenses(spark, _read(spark, data_dir, "documents"))
    named = F.filter("spans", lambda s: s["template"] < len(license_scan.NAMES))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(named, lambda s: s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.col("likeness").alias("score"))
