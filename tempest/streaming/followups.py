"""Follow-ups on a stream: a row for a sensor some time after each of its readings.

The clock is the arrival time in whole milliseconds. Pending follow-ups lie in
a table that each micro-batch takes over from the one before it, so a stopped
stream goes on with them, and those that are due are found by one filter. A
follow-up is written once the stream has seen a message that arrived ``delay``
later; readings that come later still are passed on and followed up as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.ingest import parse_feed
from tempest.sources.feeds import stream_table
from tempest.streaming.in_order import BEFORE_ALL, Turn
from tempest.streaming.ingest import append_new

COLUMNS = "kind string, id string, at timestamp, msg_id bigint"


def start_followups(spark: SparkSession, source: str, out_dir: str, checkpoint: str, after_ms: int = 2000, delay: str = "10 minutes",
                    max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Follow up the valid readings of the feed files in ``source``; write ``out_dir``/records and /timers.

    A message that is delivered again, also after a stop, adds nothing.
    Follow-ups of one sensor at the same millisecond are one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        turn = Turn(out_dir, batch_id, batch, BEFORE_ALL)
        before = turn.before("progress", "until_us bigint").first()
        batch = batch.persist()
        newest = batch.agg(F.unix_micros(F.max("received_at") - F.expr(f"INTERVAL {delay}"))).first()[0]
        until = max(before["until_us"] if before else BEFORE_ALL, BEFORE_ALL if newest is None else newest)

        readings = batch.where("reason IS NULL").select(F.lit("record").alias("kind"), "id", "at", "msg_id")
        append_new(readings, os.path.join(out_dir, "records"), batch_id, time="at")
        set_now = readings.select("id", F.timestamp_millis(F.unix_millis("at") + after_ms).alias("at"))
        pending = set_now.unionByName(turn.before("pending", "id string, at timestamp")).distinct().persist()
        due = F.unix_micros("at") <= until
        timers = pending.where(due).select(F.lit("timer").alias("kind"), "id", "at", F.lit(None).cast("bigint").alias("msg_id"))
        append_new(timers, os.path.join(out_dir, "timers"), batch_id, keys=("id", "at"), time="at")
        turn.save("pending", pending.where(~due))
        pending.unpersist()
        batch.unpersist()
        turn.save("progress", batch.sparkSession.range(1).select(F.lit(until).cast("long").alias("until_us")))

    parsed = parse_feed(stream_table(spark, source, "sensor_feed", max_files_per_trigger))
    clock = F.timestamp_millis(F.unix_millis("received_at"))
    writer = parsed.select("received_at", "reason", "id", clock.alias("at"), "msg_id").writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_followups(spark: SparkSession, out_dir: str) -> DataFrame:
    """All readings passed on, and all follow-ups whose time has come: kind, id, at, msg_id."""
    tables = [os.path.join(out_dir, name) for name in ("records", "timers")]
    records, timers = (spark.read.schema(f"{COLUMNS}, hour string, batch bigint").parquet(t).select("kind", "id", "at", "msg_id") for t in tables)
    return records.unionByName(timers)
