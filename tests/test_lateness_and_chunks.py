"""Late corrections against a plain count, and chunk widths on odd time columns."""

import random

from pyspark.sql import functions as F
from tempest.operators.scan import auto_chunk_seconds, chunk_column, time_chunk


def test_one_far_time_leaves_chunks_small(spark):
    steady = spark.range(5000).select(F.lit("s").alias("id"), F.timestamp_seconds(F.col("id") + 1_715_000_000).alias("at"))
    far = steady.unionByName(spark.sql("SELECT 's' AS id, timestamp'9000-01-01' AS at"))
    for keys in (["id"], []):
        assert auto_chunk_seconds(steady, keys, "at", target_rows=100) <= 100
        assert auto_chunk_seconds(far, keys, "at", target_rows=100) <= 100
    assert auto_chunk_seconds(far, ["id"], "at") < 5000
    assert auto_chunk_seconds(steady.limit(0), ["id"], "at") > 0


def test_only_busy_keys_are_cut_into_chunks(spark):
    key = F.when(F.col("id") % 2 == 0, "busy").otherwise(F.col("id").cast("string"))
    rows = spark.range(2000).select(key.alias("id"), F.timestamp_seconds(F.col("id") * 10).alias("at"))
    chunked = rows.withColumn("chunk", chunk_column(rows, ["id"], time_chunk("at", None)))
    assert {r.id for r in chunked.where("chunk IS NOT NULL").select("id").distinct().collect()} == {"busy"}
    assert chunked.where("id = 'busy'").select("chunk").distinct().count() > 1
