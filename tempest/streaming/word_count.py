"""Streaming word count kept current in an upserted table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.words import tokens
from tempest.sources.feeds import stream_table


def start_word_count(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = 1, available_now: bool = True,
                     channel: str | None = None) -> StreamingQuery:
    """Count words of line files arriving in ``source``; upsert changed counts.

    The running counts live in the query's state store (saved with the
    checkpoint). Each trigger emits only the words whose count changed
    (``update`` mode); they are written as ``batch=<id>`` files, and the
    current table is the latest row per word across batches, so a replayed
    batch overwrites itself and a resumed query continues the counts.
    """
    lines = stream_table(spark, source, "word_feed", max_files_per_trigger)
    if channel:
        lines = lines.filter(F.col("channel") == F.lit(channel))
    # Lines are dealt to all cores before they are split, however few files bring them.
    counts = tokens(lines.repartition("line_id")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, "updates", f"batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted table: each word's count from the latest batch that changed it."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    latest = updates.groupBy("word").agg(F.max(F.struct("batch", "cnt")).alias("last"))
    return latest.select("word", F.col("last.cnt").alias("cnt"))


def saved_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts that the job holds in its saved state, also while it is stopped: word, cnt.

    They are read from the state store in the checkpoint folder, not from the
    table of updates, and show with which totals a restart goes on.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("cnt"))
