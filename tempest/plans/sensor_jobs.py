"""Jobs over the raw sensor feed.

Each job parses the feed with the ingest rules (``tempest.operators.ingest``)
and then applies one operator. In production the readings would be
materialised once by the ingest job and the others would read that table;
here every job derives them from the feed so it can run on its own.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators import aggregates, alerts, changelog, ingest, lateness, rolling, routing, windows
from tempest.operators.scan import DEFAULT_CHUNK_SECONDS
from tempest.session import computed_once
from tempest.sinks.tables import read_back, write_tables
from tempest.sources.feeds import read_sensor_feed


def load_readings(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Typed, deduplicated readings of the sensor feed in ``data_dir``.

    With ``materialize`` the readings are saved once as a Parquet
    table in the session's shared checkpoint folder, which survives the
    loss of executors, and later stages read them from there. Jobs that
    consume the readings in several branches - a chunked scan reads them for
    its local pass and for its chunk summary - then parse the feed once
    instead of once per branch, as they would when reading the ingest job's
    readings table.
    """
    r = ingest.readings(read_sensor_feed(spark, data_dir))
    return computed_once(r) if materialize else r


# ---------------------------------------------------------------- ingest

def sensor_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the feed (batch form of the ingest job)."""
    return load_readings(spark, data_dir)


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages once each, with the first failing check, kept as their own table.

    The payload is stored exactly as received.
    """
    bad = ingest.quarantine(read_sensor_feed(spark, data_dir))
    paths = write_tables(spark, "quarantine", {"quarantine": bad})
    return read_back(spark, paths["quarantine"], bad)


def json_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings decoded from the topic's JSON messages."""
    feed = read_sensor_feed(spark, data_dir).filter(F.col("channel") == F.lit("topic"))
    parsed = ingest.parse_feed(feed).filter(F.btrim("payload", F.lit(" \t\r\n")).startswith("{"))
    return ingest.dedupe_messages(ingest.valid_readings(parsed)).select("msg_id", "id", "ts", "temp")


def file_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings parsed from the file channel's CSV lines."""
    feed = read_sensor_feed(spark, data_dir).filter(F.col("channel") == F.lit("file"))
    parsed = ingest.parse_feed(feed).filter(~F.btrim("payload", F.lit(" \t\r\n")).startswith("{"))
    return ingest.dedupe_messages(ingest.valid_readings(parsed)).select("msg_id", "id", "ts", "temp")


def sensor_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and feed rows per channel and outcome (valid or reject reason)."""
    out = ingest.outcomes(read_sensor_feed(spark, data_dir))
    # Pre-aggregate copies per msg_id, then count messages and rows.
    per_msg = out.groupBy("channel", "outcome", "msg_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_msg.groupBy("channel", "outcome").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("copies").cast("long").alias("rows"))


def sensor_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: volume, distinct seconds, temperature range, time span, resends, channels."""
    r = load_readings(spark, data_dir, materialize=True)
    # Distinct counts are computed as two grouped stages (no COUNT DISTINCT
    # expansion over the whole input): first per (id, ts, temp, channel).
    per_value = r.groupBy("id", "ts", "temp").agg(F.count(F.lit(1)).alias("n"))
    resent = per_value.groupBy("id").agg(
        F.sum(F.col("n") - 1).cast("long").alias("resent"),
        F.count_distinct("ts").alias("distinct_seconds"))
    base = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"), F.min("rt").alias("first_rt"), F.max("rt").alias("last_rt"),
        F.count_distinct("channel").cast("int").alias("channels"))
    out = base.join(resent, "id")
    return out.select("id", "readings", "distinct_seconds", "min_temp", "max_temp", "avg_temp",
                      "first_rt", "last_rt", "resent", "channels")


# ------------------------------------------------------- routing, filters

def filter_threshold(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    return routing.filter_threshold(load_readings(spark, data_dir), threshold)


def filter_key(spark: SparkSession, data_dir: str, key: str = "sensor_1") -> DataFrame:
    return routing.filter_key(load_readings(spark, data_dir), key)


def route_split(spark: SparkSession, data_dir: str, keep=("high", "low")) -> DataFrame:
    return routing.route_split(load_readings(spark, data_dir), keep)


def route_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings to a main table, the rest as (id, temp) to a side table.

    Returns both tables as one result tagged with ``output``.
    """
    main, side = routing.route_side_output(load_readings(spark, data_dir, materialize=True))
    paths = write_tables(spark, "route_side_output", {"main": main, "side": side})
    merged = routing.tag_outputs({"main": read_back(spark, paths["main"], main),
                                  "side": read_back(spark, paths["side"], side)}, "output")
    return merged.select("msg_id", "output", "id", "ts", "temp")


def high_low_split_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = routing.label_high_low(load_readings(spark, data_dir), name="stream")
    return labelled.select("msg_id", "stream", "id", "ts", "temp")


def union_socket_file(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_readings(spark, data_dir, materialize=True).select("msg_id", "channel", "id", "ts", "temp")
    socket = r.filter(F.col("channel") == F.lit("socket"))
    files = r.filter(F.col("channel") == F.lit("file"))
    return routing.union_all(socket, files)


def connect_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_readings(spark, data_dir, materialize=True)
    hot = F.col("temp") > F.lit(routing.HIGH_THRESHOLD)
    high = r.filter(hot).select("msg_id", "id", "temp")
    low = r.filter(~hot).select("msg_id", "id", "ts", "temp")
    merged = routing.tag_outputs({"high": high, "low": low}, "side")
    return merged.select("msg_id", "side", "id", "ts", "temp")


# ------------------------------------------------------------ aggregates

def sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.group_count(load_readings(spark, data_dir))


def sensor_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count written in SQL over a temporary view of the readings."""
    load_readings(spark, data_dir).createOrReplaceTempView("readings")
    return spark.sql("SELECT id, count(id) AS ct FROM readings GROUP BY id")


def sensor_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.group_min_max(load_readings(spark, data_dir))


def max_temp_by_id_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.max_by_id_ts(load_readings(spark, data_dir))


def top2_temps(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return aggregates.top_k_per_key(load_readings(spark, data_dir), k)


def temp_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_quantiles(load_readings(spark, data_dir), "id", "temp", {"p50": 0.5, "p95": 0.95})


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_readings(spark, data_dir)
    delay = (F.unix_micros("received_at") - F.col("ts") * F.lit(1_000_000)) / F.lit(1e6)
    return aggregates.approx_quantiles(r.withColumn("delay", delay), "channel", "delay",
                                       {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_readings(spark, data_dir)
    out = r.groupBy(F.window("rt", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("id", 0.02).alias("approx_sensors"))
    return out.select(F.col("w.start").alias("window_start"), "readings", "approx_sensors")


# --------------------------------------------------------------- rolling

def rolling_max_temp(spark: SparkSession, data_dir: str, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return rolling.rolling_max(load_readings(spark, data_dir, materialize=True), chunk_seconds)


def rolling_max_by_temp(spark: SparkSession, data_dir: str,
                        chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return rolling.rolling_max_by(load_readings(spark, data_dir, materialize=True), chunk_seconds)


def rolling_reduce_temp(spark: SparkSession, data_dir: str,
                        chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return rolling.rolling_reduce(load_readings(spark, data_dir, materialize=True), chunk_seconds)


def over_arrival_counts(spark: SparkSession, data_dir: str,
                        chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return rolling.over_arrival(load_readings(spark, data_dir, materialize=True), chunk_seconds)


def over_event_time_counts(spark: SparkSession, data_dir: str,
                           chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Running count and max per sensor in event-time order, ties sharing a result.

    Readings behind the ascending watermark (ts below the largest ts seen
    before them) are dropped first.
    """
    from tempest.operators.scan import Running, keyed_scan, time_chunk
    traced = lateness.with_prior_max(load_readings(spark, data_dir, materialize=True))
    kept = traced.filter(F.col("prior_max").isNull() | (F.col("ts") >= F.col("prior_max")))
    out = keyed_scan(kept, ["id"], ["rt"], time_chunk("rt", chunk_seconds), running=[
        Running("ct", "count", F.lit(1)), Running("max_temp", "max", F.col("temp"))], range_frame=True)
    return out.select("msg_id", "id", "rt", "ct", "max_temp")


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.count_changelog(load_readings(spark, data_dir, materialize=True))


def min_max_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.min_max_changelog(load_readings(spark, data_dir, materialize=True))


# ---------------------------------------------------------------- alerts

def jump_alert(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    return alerts.jump_alert(load_readings(spark, data_dir, materialize=True), limit)


def trend_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising readings to a main table, equal or falling ones with the drop to a side table."""
    routed = alerts.trend_route(load_readings(spark, data_dir, materialize=True))
    main = routed.filter(F.col("route") == F.lit("main"))
    side = routed.filter(F.col("route") == F.lit("side"))
    paths = write_tables(spark, "trend_route", {"main": main, "side": side})
    return read_back(spark, paths["main"], routed).unionByName(read_back(spark, paths["side"], routed))


def no_drop_alert(spark: SparkSession, data_dir: str, interval_s: int = 10) -> DataFrame:
    return alerts.no_drop_alert(load_readings(spark, data_dir, materialize=True), interval_s)


def no_drop_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated no-drop alerts of a sensor joined into incidents that a fall closes."""
    return alerts.no_drop_incidents(load_readings(spark, data_dir, materialize=True))


def no_drop_alert_event_time(spark: SparkSession, data_dir: str, interval_s: int = 10, delay_s: int = 2) -> DataFrame:
    """The no-drop alert on event time; readings behind the watermark go to their own table instead."""
    r = lateness.with_watermark(load_readings(spark, data_dir, materialize=True), delay_s)
    late = F.coalesce(F.col("ts") <= F.col("wm"), F.lit(False))
    split = {"late": r.where(late), "in_time": r.where(~late)}
    paths = write_tables(spark, "no_drop_event_time", split)
    in_time = read_back(spark, paths["in_time"], split["in_time"])
    return alerts.no_drop_alert(in_time, interval_s, order=("rt", "received_at", "msg_id"))


def sensor_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, jump alerts, largest jump, side routes, no-drop alerts."""
    r = load_readings(spark, data_dir, materialize=True)
    counts = r.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    jumps = alerts.jump_alert(r).groupBy("id").agg(F.count(F.lit(1)).alias("jumps"), F.max("diff").alias("max_jump"))
    sides = alerts.trend_route(r).filter(F.col("route") == F.lit("side")).groupBy("id").agg(
        F.count(F.lit(1)).alias("side_routes"))
    nd = alerts.no_drop_alert(r).groupBy("id").agg(
        F.count(F.lit(1)).alias("no_drop_alerts"), F.max("alert_at").alias("last_alert_at"))
    out = counts.join(jumps, "id", "left").join(sides, "id", "left").join(nd, "id", "left")
    zero = F.lit(0).cast("long")
    return out.select("id", "readings", F.coalesce("jumps", zero).alias("jumps"), "max_jump",
                      F.coalesce("side_routes", zero).alias("side_routes"),
                      F.coalesce("no_drop_alerts", zero).alias("no_drop_alerts"), "last_alert_at")


def delayed_followups(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Every reading as a 'record' row plus one 'timer' row per distinct (id, time + delay)."""
    r = load_readings(spark, data_dir, materialize=True)
    at = F.timestamp_millis(F.floor(F.unix_micros("received_at") / F.lit(1000)))
    records = r.select(F.lit("record").alias("kind"), "id", at.alias("at"), "msg_id")
    timers = r.select("id", (F.unix_millis(at) + F.lit(delay_ms)).alias("t")).distinct().select(
        F.lit("timer").alias("kind"), "id", F.timestamp_millis("t").alias("at"),
        F.lit(None).cast("long").alias("msg_id"))
    return records.unionByName(timers)


# ---------------------------------------------------------- time windows

def tumble_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_readings(spark, data_dir), ["id"], "rt", 5)


def slide_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_readings(spark, data_dir), ["id"], "rt", 10, 2,
                                 [F.count(F.lit(1)).alias("cnt"), F.max("temp").alias("max_temp")])


def window_field_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    first = F.min(F.struct("received_at", "msg_id", "ts")).getField("ts")
    out = windows.window_counts(load_readings(spark, data_dir), ["id"], "rt", 5, None, [
        first.alias("first_ts"), F.sum("temp").alias("sum_temp"), F.max("temp").alias("max_temp")])
    return out.select("id", "window_start", "first_ts", "sum_temp", "max_temp")


def tumble_proctime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_readings(spark, data_dir), ["id"], "received_at", 10)


def slide_proctime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_readings(spark, data_dir), ["id"], "received_at", 10, 5)


def slide_gapped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_readings(spark, data_dir), ["id"], "received_at", 2, 5)


def session_event(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.sessions(load_readings(spark, data_dir, materialize=True), ["id"], "rt", 5, {
        "cnt": ("count", F.lit(1)), "min_temp": ("min", F.col("temp")), "max_temp": ("max", F.col("temp"))})
    return out.select("id", "session_start", "session_end", F.col("cnt").cast("long").alias("cnt"),
                      "min_temp", "max_temp")


def session_proctime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.sessions(load_readings(spark, data_dir, materialize=True), ["id"], "received_at", 5, {"cnt": ("count", F.lit(1))})
    return out.select("id", "session_start", "session_end", F.col("cnt").cast("long").alias("cnt"))


def count_tumble_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.count_tumble(load_readings(spark, data_dir, materialize=True), ["id"], rolling.ARRIVAL, "received_at", 5, [
        F.sum("temp").alias("sum_temp"), F.max("temp").alias("max_temp"),
        F.max_by("msg_id", "__n").alias("last_msg_id")])
    return out.select("id", "window_no", "cnt", "sum_temp", "max_temp", "last_msg_id")


def count_slide_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.count_slide(load_readings(spark, data_dir, materialize=True), ["id"], rolling.ARRIVAL, "received_at", 5, 2, [
        F.sum("temp").alias("sum_temp"), F.max("temp").alias("max_temp"),
        F.max_by("msg_id", "__n").alias("msg_id")])
    return out.select("id", "n", "cnt", "sum_temp", "max_temp", "msg_id")


# -------------------------------------------------------------- lateness

def watermark_trace(spark: SparkSession, data_dir: str, delay_s: int = 2) -> DataFrame:
    return lateness.watermark_trace(load_readings(spark, data_dir, materialize=True), delay_s)


def ascending_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.ascending_violations(load_readings(spark, data_dir, materialize=True))


def tumble_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s event-time counts with 2 s delay and 2 s lateness.

    Writes three tables: the final counts per window, one corrected count per
    accepted late reading, and the rejected readings (the late output).
    Returns the final counts.
    """
    return _late_job(spark, data_dir, "tumble_late", 5, 5, 2)


def _late_job(spark: SparkSession, data_dir: str, job: str, size_s: int, slide_s: int,
              lateness_s: int) -> DataFrame:
    # The watermark scan feeds three outputs: hold its result in executor
    # storage while they are written, then release it.
    traced = lateness.with_watermark(load_readings(spark, data_dir, materialize=True), 2)
    traced = traced.persist(StorageLevel.MEMORY_AND_DISK)
    counts = lateness.late_corrected_counts(traced, size_s, slide_s, lateness_s)
    corrections = lateness.late_corrections(traced, size_s, slide_s, lateness_s)
    late = lateness.rejected_everywhere(traced, size_s, slide_s, lateness_s)
    paths = write_tables(spark, job, {"counts": counts, "corrections": corrections, "late": late})
    traced.unpersist()
    return read_back(spark, paths["counts"], counts)


def late_rows_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings rejected by their 5 s window, written to their own table."""
    traced = lateness.with_watermark(load_readings(spark, data_dir, materialize=True), 2)
    late = lateness.rejected_everywhere(traced, 5, 5, 2)
    paths = write_tables(spark, "late_rows", {"late": late})
    return read_back(spark, paths["late"], late)


def sliding_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature per sensor over 30 s event-time windows every 5 s.

    Readings behind the 2 s watermark are dropped for a window once it has
    closed. The window results are written append-only and returned from
    that output.
    """
    traced = lateness.with_watermark(load_readings(spark, data_dir, materialize=True), 2)
    result = lateness.sliding_max_on_time(traced, 30, 5)
    paths = write_tables(spark, "sliding_max_temp", {"windows": result})
    return read_back(spark, paths["windows"], result)


def sliding_count_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 s windows every 5 s with 2 s delay and 2 s lateness; tables as for the tumbling job."""
    return _late_job(spark, data_dir, "sliding_late", 30, 5, 2)


def sliding_count_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    traced = lateness.with_watermark(load_readings(spark, data_dir, materialize=True), 2)
    return lateness.rejected_everywhere(traced, 30, 5, 2)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings behind the watermark, rejected readings and largest arrival delay."""
    traced = lateness.with_watermark(load_readings(spark, data_dir, materialize=True), 2)
    behind = F.coalesce(F.col("ts") <= F.col("wm"), F.lit(False))
    last_end = F.floor(F.col("ts") / F.lit(5)) * F.lit(5) + F.lit(5)
    rejected = F.coalesce(F.col("wm") >= last_end + F.lit(2), F.lit(False))
    delay = F.floor((F.unix_micros("received_at") - F.col("ts") * F.lit(1_000_000)) / F.lit(1_000_000))
    return traced.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(behind.cast("long")).alias("behind"),
        F.sum(rejected.cast("long")).alias("rejected"),
        F.max(delay).cast("long").alias("max_delay"))


# ---------------------------------------------------- user-defined code

def avg_temp_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature per sensor through the (sum, count) user aggregate."""
    from tempest.functions.udfs import register_avg_merge, user_average
    register_avg_merge(spark)
    return user_average(load_readings(spark, data_dir, materialize=True).select("msg_id", "id", "temp"), "id", "temp")


def lateral_split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading joined to the pieces of its id split on '_', with lengths."""
    from tempest.functions.text import java_split
    r = load_readings(spark, data_dir)
    pieces = r.select("msg_id", "id", F.posexplode(java_split(F.col("id"), "_")).alias("pos", "word"))
    return pieces.select("msg_id", "id", F.col("pos").cast("int").alias("pos"), "word",
                         F.char_length("word").cast("int").alias("len"))


def id_length_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered id-length function applied to every reading, through SQL."""
    from tempest.functions.udfs import register_id_length
    name = register_id_length(spark)
    load_readings(spark, data_dir).createOrReplaceTempView("readings")
    return spark.sql(f"SELECT msg_id, id, {name}(id) AS id_len FROM readings")


class _FahrenheitConverter:
    """A per-task resource: converts Celsius and counts what it converted."""

    def __init__(self) -> None:
        self.converted = 0

    def convert(self, celsius):
        self.converted += len(celsius)
        return celsius * 9.0 / 5.0 + 32.0

    def close(self) -> None:
        self.converted = 0


def _convert_hot(resource: _FahrenheitConverter, batch):
    hot = batch[batch["temp"] > 30.0].copy()
    hot["temp_f"] = resource.convert(hot["temp"])
    return hot[["msg_id", "id", "ts", "temp", "temp_f"]]


MAP_WITH_RESOURCE_SCHEMA = "msg_id bigint, id string, ts bigint, temp double, temp_f double"


def map_with_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter readings above 30 degrees and map them to Fahrenheit with a per-task converter."""
    from tempest.operators.user_code import map_with_resource as run_with_resource
    r = load_readings(spark, data_dir).select("msg_id", "id", "ts", "temp")
    return run_with_resource(r, _FahrenheitConverter, _convert_hot, MAP_WITH_RESOURCE_SCHEMA)


PROCESS_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("at", T.TimestampType()), T.StructField("msg_id", T.LongType()),
    T.StructField("temp", T.DoubleType()),
])


def _on_reading(ctx, row) -> None:
    # Main output: every reading; side output: readings above 30 degrees;
    # a timer 2 s later reports the last temperature seen by then.
    ctx.output("main", (row.id, row.received_at, row.msg_id, row.temp))
    if row.temp > 30.0:
        ctx.output("high", (row.id, row.received_at, row.msg_id, row.temp))
    ctx.state["last"] = row.temp
    ctx.register_timer(row.received_at + _TWO_SECONDS)


_TWO_SECONDS = pd.Timedelta(seconds=2)


def _on_timer(ctx, at) -> None:
    ctx.output("timer", (ctx.key[0], at, None, ctx.state.get("last")))


def process_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-record callback with main and side outputs and processing-time timers."""
    from tempest.operators.user_code import process_records
    r = load_readings(spark, data_dir).select("msg_id", "id", "received_at", "temp")
    return process_records(r, ["id"], ["received_at", "msg_id"], "received_at", _on_reading, _on_timer,
                           PROCESS_SCHEMA)
