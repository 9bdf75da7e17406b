"""Streaming ingest: raw feed files -> readings and quarantine tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.ingest import QUARANTINE_COLUMNS, READING_COLUMNS, parse_messages, recover
from tempest.operators.routing import HIGH_THRESHOLD
from tempest.sources.feeds import stream_table

COLUMN_TYPES = {"msg_id": "bigint", "received_at": "timestamp", "channel": "string", "payload": "string", "reason": "string",
                "id": "string", "ts": "bigint", "temp": "double", "rt": "timestamp", "kind": "string", "at": "timestamp"}
RECOVERED_COLUMNS = [*READING_COLUMNS, "reason"]
HIGH_LOW_COLUMNS = ["msg_id", "received_at", "id", "ts", "temp"]


def _written(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in columns)
    return spark.read.schema(f"{schema}, hour string, batch bigint").parquet(path)


def append_new(rows: DataFrame, path: str, batch_id: int, keys: tuple[str, ...] = ("msg_id",), time: str = "received_at") -> None:
    """Append a micro-batch to the table at ``path``, each message once however late it is read.

    Copies of a message share their arrival time, so only the arrival hours
    that the batch touches, between its first and last arrival, are searched
    for messages written before. Hours are counted since 1970, whatever the
    session's time zone. A replayed batch replaces its own files and doesn't
    count as written before.
    """
    fresh = rows.withColumn("hour", F.floor(F.unix_micros(time) / F.lit(3_600_000_000)).cast("string"))
    if batch_id:
        spans = fresh.groupBy("hour").agg(F.unix_micros(F.min(time)).alias("first"), F.unix_micros(F.max(time)).alias("last"))
        met = spans.agg(F.collect_list("hour").alias("hours"), F.min("first").alias("first"), F.max("last").alias("last")).first()
        first, last = (F.timestamp_micros(F.lit(met[end]).cast("long")) for end in ("first", "last"))
        before = (_written(rows.sparkSession, path, rows.columns)
                  .where(F.col("hour").isin(met["hours"]) & (F.col("batch") != batch_id) & F.col(time).between(first, last)).select(*keys))
        if not before.isEmpty():
            fresh = fresh.join(before, list(keys), "left_anti")
    fresh.distinct().write.mode("overwrite").partitionBy("hour").parquet(os.path.join(path, f"batch={batch_id}"))


def follow_messages(spark: SparkSession, source: str, checkpoint: str, write: Callable[[DataFrame, int], None],
                    max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Follow the feed files in ``source`` and call ``write`` with each micro-batch's parsed messages and its number.

    Messages are dealt by their id before they are parsed: every core gets its
    share however few files there are, and copies of a message meet without
    another shuffle. They are parsed once for all that ``write`` does.
    """
    def parse_and_write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch.repartition("msg_id")).persist()
        try:
            write(parsed, batch_id)
        finally:
            parsed.unpersist()

    writer = (stream_table(spark, source, "sensor_feed", max_files_per_trigger).writeStream
              .foreachBatch(parse_and_write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Run ingest over feed files in ``source``; write ``out_dir``/readings and /quarantine.

    Files may come in any order, and a message may arrive again after a stop:
    both tables hold every message once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.filter(F.col("reason").isNull()).select(*READING_COLUMNS), os.path.join(out_dir, "readings"), batch_id)
        append_new(batch.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), os.path.join(out_dir, "quarantine"), batch_id)

    return follow_messages(spark, source, checkpoint, write, max_files_per_trigger, available_now)


def start_high_low(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = 1, available_now: bool = True,
                   threshold: float = HIGH_THRESHOLD) -> StreamingQuery:
    """Split parsed readings into 'high' and 'low' tables, progress saved per trigger."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("reason").isNull()).select(*HIGH_LOW_COLUMNS)
        hot = F.col("temp") > F.lit(threshold)
        append_new(batch.filter(hot), os.path.join(out_dir, "high"), batch_id)
        append_new(batch.filter(~hot), os.path.join(out_dir, "low"), batch_id)

    return follow_messages(spark, source, checkpoint, write, max_files_per_trigger, available_now)


def read_output(spark: SparkSession, out_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read one output table written by a streaming job."""
    return _written(spark, os.path.join(out_dir, name), columns).select(*columns)


def read_readings(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """All readings written, or those that one micro-batch added."""
    written = _written(spark, os.path.join(out_dir, "readings"), READING_COLUMNS)
    return (written if batch_id is None else written.where(F.col("batch") == batch_id)).select(*READING_COLUMNS)


def read_recovered(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings that were in the quarantine once, with the reason for it."""
    return read_output(spark, out_dir, "readings", RECOVERED_COLUMNS).where("reason IS NOT NULL")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid messages that no replay has recovered."""
    return read_output(spark, out_dir, "quarantine", QUARANTINE_COLUMNS).join(read_recovered(spark, out_dir).select("msg_id"), "msg_id", "left_anti")


def replay_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Repair quarantined messages and move those now valid to the readings table; return them.

    They are written once, to the readings, with the reason for which they were
    quarantined; by it the quarantine leaves them out. So a replay that fails
    moves all of its messages or none, and the next one takes up what is left.
    """
    path = os.path.join(out_dir, "readings")
    first = _written(spark, path, ["msg_id"]).agg(F.min("batch")).first()[0]
    # Replays count down from -1, beside the numbers of the stream's micro-batches.
    number = min(first or 0, 0) - 1
    valid = recover(read_quarantine(spark, out_dir)).where("now IS NULL").select(*RECOVERED_COLUMNS)
    append_new(valid, path, number)
    return _written(spark, path, RECOVERED_COLUMNS).where(F.col("batch") == number).select(*RECOVERED_COLUMNS)
