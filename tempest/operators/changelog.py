"""Retraction changelogs of updating per-key aggregates.

An updating result is emitted as a stream of changes: a retract row
(``is_add`` false) with the old value and an add row with the new one. A
change that leaves the result unchanged emits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.rolling import ARRIVAL
from tempest.operators.scan import DEFAULT_CHUNK_SECONDS, Running, keyed_scan, time_chunk


def count_changelog(readings: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per-sensor reading count as -old/+new changes, one pair per reading."""
    counted = keyed_scan(readings, ["id"], ARRIVAL, time_chunk("received_at", chunk_seconds),
                         running=[Running("ct", "count", F.lit(1))])
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("ct") - 1).alias("ct")),
        F.struct(F.lit(True).alias("is_add"), F.col("ct").alias("ct")))
    out = counted.select("msg_id", "id", F.explode(changes).alias("c"))
    out = out.filter(F.col("c.is_add") | (F.col("c.ct") > 0))
    return out.select("msg_id", F.col("c.is_add").alias("is_add"), "id", F.col("c.ct").alias("ct"))


def min_max_changelog(readings: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per-sensor (min, max) temperature changes; silent when a reading changes neither."""
    scanned = keyed_scan(readings, ["id"], ARRIVAL, time_chunk("received_at", chunk_seconds), running=[
        Running("min_temp", "min", F.col("temp")),
        Running("max_temp", "max", F.col("temp")),
        Running("old_min", "min", F.col("temp"), exclusive=True),
        Running("old_max", "max", F.col("temp"), exclusive=True),
    ])
    first = F.col("old_min").isNull()
    changed = first | (F.col("old_min") != F.col("min_temp")) | (F.col("old_max") != F.col("max_temp"))
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("old_min").alias("min_temp"), F.col("old_max").alias("max_temp")),
        F.struct(F.lit(True).alias("is_add"), F.col("min_temp").alias("min_temp"), F.col("max_temp").alias("max_temp")))
    out = scanned.filter(changed).select("msg_id", "id", first.alias("first"), F.explode(changes).alias("c"))
    out = out.filter(F.col("c.is_add") | ~F.col("first"))
    return out.select("msg_id", F.col("c.is_add").alias("is_add"), "id",
                      F.col("c.min_temp").alias("min_temp"), F.col("c.max_temp").alias("max_temp"))
