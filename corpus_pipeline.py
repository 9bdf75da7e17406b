"""From raw documents to training shards in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, sources are mixed to their target weights, and
the mix is dealt to shards. Each stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.benchmark_overlap import Q, find_benchmark_overlaps
from tempest.llm.near_duplicates import near_duplicates
from tempest.llm.queries import SHARDS, source_weights
from tempest.llm.sharding import shard_documents
from tempest.llm.source_mix import mix_sources, repeat_documents
from tempest.llm.tables import few, free_name, save_table
from tempest.llm.toxicity import learn, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the folder's labels doesn't reject."""
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return score_toxicity(spark, docs, model, score_col=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that is at least 80% alike; a null id comes last."""
    rows, row = _numbered(spark, docs)
    groups = near_duplicates(spark, rows, id_col=row, percent=80).select(F.col("id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias(row)).select(row)
    return rows.join(few(save_table(spark, kept, "kept")), row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in their text; items of fewer than eight characters occur in any text and are no leak."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.length("text") >= Q)
    rows, row = _numbered(spark, docs)
    leaks = find_benchmark_overlaps(spark, rows, benchmark, id_col=row).select(F.col("id").alias(row)).distinct()
    return rows.join(few(save_table(spark, leaks, "leaks")), row, "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    rows, row = _numbered(spark, docs)
    mixed = mix_sources(spark, rows, source_weights, row_col=row)
    return repeat_documents(rows, mixed.withColumn("id", F.col(row)), id_col=row).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every document of the mix."""
    return shard_documents(spark, docs, SHARDS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written with a number for each row, since ids may be null or repeat, and that column's name."""
    row = free_name(docs, "_row")
    return save_table(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
