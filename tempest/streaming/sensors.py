"""Streaming jobs that follow each sensor reading by reading: the watch and the stores.

Both apply readings in arrival order (see ``tempest.streaming.in_order``) and
carry one row per sensor from micro-batch to micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.functions.text import format_temp
from tempest.operators.rolling import ARRIVAL
from tempest.operators.scan import Previous, Running, keyed_scan, time_chunk
from tempest.sinks.tables import read_keyed, upsert_batch
from tempest.sinks.writers import write_batch_files
from tempest.streaming.in_order import DELAY_SECONDS, Turn, read_table, start_in_order

JUMP_LIMIT = 10.0
WATCHED = ("msg_id bigint, id string, ts bigint, temp double, prev_temp double, max_temp double, "
           "jump boolean, route string")
WATCH_STATE = "id string, received_at timestamp, msg_id bigint, temp double, peak double"
STORE_STATE = "id string, ct bigint, received_at timestamp, msg_id bigint, ts bigint, temp double, changed boolean"
COUNTS, HASH, INDEX = "id string, ct bigint", "field string, value string", "doc_id string, id string, ts string, temp string"


def _watch(turn: Turn) -> None:
    # A sensor's state joins the scan as a reading before its new ones.
    state = turn.before("sensors", WATCH_STATE).withColumn("ts", F.lit(None).cast("long")).withColumn("seen", F.lit(True))
    fresh = turn.ready.select("id", "received_at", "msg_id", "ts", "temp", F.col("temp").alias("peak"), F.lit(False).alias("seen"))
    rows = fresh.unionByName(state)
    scanned = keyed_scan(rows, ["id"], ARRIVAL, time_chunk("received_at", None),
                         running=[Running("max_temp", "max", F.col("peak"))], previous=[Previous("prev_temp", F.col("temp"))])
    jump = F.coalesce(F.abs(F.col("temp") - F.col("prev_temp")) > JUMP_LIMIT, F.lit(False))
    rising = F.col("temp") > F.coalesce("prev_temp", F.lit(0.0))
    watched = turn.save("watched", scanned.filter(~F.col("seen")).select(
        "msg_id", "id", "ts", "temp", "prev_temp", "max_temp", jump.alias("jump"),
        F.when(rising, "main").otherwise("side").alias("route")), partition_by=("route",))
    turn.save("jumps", watched.filter("jump").select(
        "msg_id", "id", "ts", "prev_temp", "temp", F.abs(F.col("temp") - F.col("prev_temp")).alias("diff")))
    last = F.max_by(F.struct("received_at", "msg_id", "temp"), F.struct(*ARRIVAL)).alias("last")
    turn.save("sensors", rows.groupBy("id").agg(last, F.max("peak").alias("peak")).select("id", "last.*", "peak"))


def start_watch(spark: SparkSession, source: str, out_dir: str, checkpoint: str, delay_s: int = DELAY_SECONDS,
                max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Give every reading its sensor's previous and highest temperature, a jump flag and a route.

    The table ``watched`` has a folder for each route, ``main`` (rising) and
    ``side``; ``jumps`` holds the readings more than 10 degrees from the one before.
    """
    return start_in_order(spark, source, out_dir, checkpoint, _watch, delay_s, max_files_per_trigger, available_now)


def read_watched(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every watched reading of both routes."""
    return read_table(spark, out_dir, "watched", WATCHED)


def _sync(turn: Turn) -> None:
    state = turn.before("sensors", STORE_STATE).withColumn("changed", F.lit(False))
    fresh = turn.ready.select("id", F.lit(1).cast("long").alias("ct"), "received_at", "msg_id", "ts", "temp", F.lit(True).alias("changed"))
    last = F.max_by(F.struct("received_at", "msg_id", "ts", "temp"), F.struct(*ARRIVAL)).alias("last")
    merged = fresh.unionByName(state).groupBy("id").agg(F.sum("ct").alias("ct"), last, F.max("changed").alias("changed"))
    changed = turn.save("sensors", merged.select("id", "ct", "last.*", "changed")).filter("changed")
    temp = format_temp(F.col("temp"))
    spark, number = changed.sparkSession, turn.number + 1
    for name, rows, key in (
            ("count_store", changed.select("id", "ct"), "id"),
            ("latest_temp", changed.select(F.col("id").alias("field"), temp.alias("value")), "field"),
            ("index", changed.select(F.col("id").alias("doc_id"), "id", F.col("ts").cast("string").alias("ts"), temp.alias("temp")), "doc_id")):
        upsert_batch(spark, rows, os.path.join(turn.folder, name), number, key)


def fill_stores(out_dir: str, count_store: DataFrame, latest_temp: DataFrame) -> None:
    """Put earlier contents into the count table and the hash, before the first start of the job."""
    write_batch_files(count_store.select("id", "ct"), os.path.join(out_dir, "count_store"), 0, fmt="parquet")
    write_batch_files(latest_temp.select("field", "value"), os.path.join(out_dir, "latest_temp"), 0, fmt="parquet")


def start_store_sync(spark: SparkSession, source: str, out_dir: str, checkpoint: str, delay_s: int = DELAY_SECONDS,
                     max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the count table, the latest-temperature hash and the search index in step with one read of the feed.

    Each micro-batch upserts the sensors it changed into all three, with totals
    from the job's own state, so a repeated micro-batch changes nothing.
    """
    return start_in_order(spark, source, out_dir, checkpoint, _sync, delay_s, max_files_per_trigger, available_now)


def read_stores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per sensor in any store: id, ct, value, doc_ts, doc_temp."""
    table = lambda name, schema, key: read_keyed(spark, os.path.join(out_dir, name), schema, key)
    hashed = table("latest_temp", HASH, "field").withColumnRenamed("field", "id")
    documents = table("index", INDEX, "doc_id").select("id", F.col("ts").alias("doc_ts"), F.col("temp").alias("doc_temp"))
    return table("count_store", COUNTS, "id").join(hashed, "id", "full_outer").join(documents, "id", "full_outer")
