"""Streaming event-time tables and windowed aggregates from Spark built-ins.

``event_time_readings`` declares the readings stream as an event-time table:
parsed and deduplicated readings with ``rt`` as the event-time column, a
bounded-disorder watermark and, optionally, a temporary view for SQL.
Windowed aggregates over it run in ``append`` mode - a window is written
once, when the watermark passes its end - to a file sink whose own commit
log makes the output exactly-once across restarts.

Spark's streaming watermark advances once per micro-batch and drops rows
behind it before aggregation; the batch operators in
``tempest.operators.lateness`` apply the per-reading watermark instead.
``start_window_counts`` drops nothing: it keeps readings whose window has
closed in a table of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tempest.operators.ingest import READING_COLUMNS, parse_messages
from tempest.sources.feeds import stream_table
from tempest.streaming.ingest import append_new


def event_time_readings(spark: SparkSession, source: str, delay: str = "2 seconds",
                        view: str | None = None, max_files_per_trigger: int | None = 1, copies: bool = False) -> DataFrame:
    """Readings stream with event time ``rt`` and a watermark of ``delay``.

    Finding copies of a message drops readings behind the watermark. With
    ``copies`` all rows stay, for a writer that finds copies itself.
    """
    # Dealt by message, so that every core parses its share however few files there are.
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger).repartition("msg_id")
    readings = parse_messages(feed).filter(F.col("reason").isNull()).select(*READING_COLUMNS)
    # One watermark per query: copies of a message share their event time,
    # so deduplication runs under the event-time watermark itself.
    declared = readings.withWatermark("rt", delay)
    if not copies:
        declared = declared.dropDuplicatesWithinWatermark(["msg_id"])
    if view:
        declared.createOrReplaceTempView(view)
    return declared


def window_aggregate(readings: DataFrame, keys: list[str], size: str, slide: str | None = None,
                     aggs: list[Column] | None = None, time_col: str = "rt") -> DataFrame:
    """Per key and event-time window (tumbling, or sliding with ``slide``)."""
    aggs = aggs or [F.count(F.lit(1)).alias("cnt")]
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = readings.groupBy(*keys, win.alias("w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "w")]
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def session_aggregate(readings: DataFrame, keys: list[str], gap: str, aggs: list[Column] | None = None,
                      time_col: str = "rt") -> DataFrame:
    """Per key and event-time session (``append`` mode only)."""
    aggs = aggs or [F.count(F.lit(1)).alias("cnt")]
    out = readings.groupBy(*keys, F.session_window(time_col, gap).alias("s")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "s")]
    return out.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), *rest)


def start_append(result: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = True) -> StreamingQuery:
    """Write a windowed result in append mode to files, exactly once."""
    writer = (result.writeStream.outputMode("append").format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_window_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, size: str = "5 seconds",
                        delay: str = "2 seconds", view: str = "event_time_readings", max_files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Count readings per sensor and window; write ``out_dir``/counts, /late and /readings.

    A window is counted once, after the micro-batch in which the watermark
    passes its end. Readings that come later go to ``late``, however late they
    are. A replayed micro-batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table = lambda name: os.path.join(out_dir, name)
        batch = batch.persist()
        try:
            append_new(batch, table("readings"), batch_id)
        finally:
            batch.unpersist()
        schema = StructType([*batch.schema.fields, StructField("batch", LongType())])
        readings = session.read.schema(schema).parquet(table("readings")).where(F.col("batch") <= batch_id)
        new = readings.where(F.col("batch") == batch_id)

        # The watermark before and after this micro-batch, in microseconds; it never goes back.
        before = None
        if batch_id:
            before = (session.read.schema("passed bigint, batch bigint").parquet(table("watermark"))
                      .where(F.col("batch") < batch_id).agg(F.max("passed")).first()[0])
        reached = new.agg(F.unix_micros(F.max("rt") - F.expr(f"INTERVAL {delay}"))).first()[0]
        after = max((t for t in (before, reached) if t is not None), default=None)

        end = F.unix_micros(F.window("rt", size)["end"])
        closed_before = F.lit(False) if before is None else F.col("_end") <= before
        closed_now = F.lit(False) if after is None else F.col("_end") <= after
        place = lambda name: os.path.join(table(name), f"batch={batch_id}")
        new.withColumn("_end", end).where(closed_before).select(*READING_COLUMNS).write.mode("overwrite").parquet(place("late"))
        if before is not None:
            readings = readings.where(F.col("rt") >= F.timestamp_micros(F.lit(before)) - F.expr(f"INTERVAL {size}"))
        closing = readings.withColumn("_end", end).where(closed_now & ~closed_before)
        window_aggregate(closing.select(*READING_COLUMNS), ["id"], size).write.mode("overwrite").parquet(place("counts"))
        session.createDataFrame([(after,)], "passed bigint").write.mode("overwrite").parquet(place("watermark"))

    stream = event_time_readings(spark, source, delay, view, max_files_per_trigger, copies=True)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings that came after their window had been counted."""
    return spark.read.parquet(os.path.join(out_dir, "late")).select(*READING_COLUMNS)


def read_window_counts(spark: SparkSession, out_dir: str, size: str = "5 seconds") -> DataFrame:
    """The counts of closed windows, with late readings added to theirs."""
    counts = spark.read.parquet(os.path.join(out_dir, "counts")).drop("batch")
    late = window_aggregate(read_late(spark, out_dir), ["id"], size)
    return counts.unionByName(late).groupBy("id", "window_start", "window_end").agg(F.sum("cnt").alias("cnt"))


def group_counts(readings: DataFrame, key: str = "id") -> DataFrame:
    """Continuously updated count per key; run it in ``update`` mode."""
    return readings.groupBy(key).agg(F.count(F.lit(key)).alias("ct"))
