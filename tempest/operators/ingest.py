"""Ingest: raw sensor messages to typed readings plus a quarantine.

Rows that share a ``msg_id`` are redeliveries of one message and are kept
once. A reading resent under a new ``msg_id`` is a separate reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions.payload import json_member, parse_payload_columns
from tempest.sources.feeds import spread_small_input

READING_COLUMNS = ["msg_id", "received_at", "channel", "id", "ts", "temp", "rt"]
QUARANTINE_COLUMNS = ["msg_id", "received_at", "channel", "payload", "reason"]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add parsed ``id``, ``ts``, ``temp``, ``rt`` and a reject ``reason``.

    Works on batch and streaming feeds; no rows are dropped.
    """
    return parse_messages(spread_small_input(feed, "msg_id"))


def parse_messages(feed: DataFrame) -> DataFrame:
    """``parse_feed`` for a feed that is spread over the cores already."""
    base = feed.select("msg_id", "received_at", "channel", "payload")
    return parse_payload_columns(base).withColumn("rt", F.timestamp_seconds(F.col("ts")))


def dedupe_messages(df: DataFrame) -> DataFrame:
    """Keep one row per ``msg_id``.

    Redelivered copies are identical rows, so a plain ``distinct`` over the
    projected columns keeps exactly one per message. It plans as a hash
    aggregate with map-side partial deduplication, where
    ``dropDuplicates(["msg_id"])`` would need a sort-based ``first()``.
    """
    return df.distinct()


def valid_readings(parsed: DataFrame) -> DataFrame:
    """The valid side of a parsed feed, without deduplication."""
    return parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def readings(feed: DataFrame) -> DataFrame:
    """Typed readings: one row per valid message.

    Columns: msg_id, received_at, channel, id, ts (epoch seconds), temp,
    rt (ts as a UTC timestamp). Parsing and projection happen before the
    deduplicating shuffle, so the raw payload never crosses the network.
    """
    return dedupe_messages(valid_readings(parse_feed(feed)))


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid messages, once per ``msg_id``, with the first failing check."""
    parsed = parse_feed(feed)
    bad = parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return dedupe_messages(bad)


def outcomes(feed: DataFrame) -> DataFrame:
    """Per feed row: msg_id, channel and outcome ('valid' or the reason)."""
    parsed = parse_feed(feed)
    return parsed.select("msg_id", "channel", F.coalesce("reason", F.lit("valid")).alias("outcome"))


# A time written as a date string, alone or as the second field of a line.
DATE_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
LINE_TIME = r"^([^,]*,[ \t\r\n]*)" + DATE_TIME + r"(?=[ \t\r\n]*(?:,|\z))"


def recover(quarantined: DataFrame) -> DataFrame:
    """Repair quarantined messages and judge them again.

    In a line without commas every semicolon is read as a comma, and a time
    written YYYY-MM-DD HH:MM:SS becomes epoch seconds. Keeps all columns, and
    adds the parsed fields and ``now``, the reason for which a message is still
    invalid, null if it has become valid.
    """
    text = F.btrim(F.col("payload"), F.lit(" \t\r\n"))
    seconds = lambda written: F.unix_seconds(F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH:mm:ss"))).cast("string")
    line = F.when(text.contains(","), text).otherwise(F.translate(text, ";", ","))
    line_time = seconds(F.regexp_extract(line, LINE_TIME, 2))
    line = F.when(line_time.isNull(), line).otherwise(F.regexp_replace(line, F.lit(LINE_TIME), F.concat(F.lit("$1"), line_time)))
    # Only the time is at fault in such an object, so it is written anew from its members.
    member = lambda name: json_member(F.try_parse_json(text), f"$.{name}")
    json_time = seconds(F.regexp_extract(member("ts"), f"^{DATE_TIME}$", 1))
    whole = F.to_json(F.struct(member("id").alias("id"), json_time.alias("ts"), member("temp").alias("temp")))
    json = F.when((F.col("reason") == "bad_ts") & json_time.isNotNull(), whole).otherwise(text)
    staged = quarantined.withColumn("repaired", F.when(text.startswith("{"), json).otherwise(line))
    parsed = parse_payload_columns(staged.withColumnRenamed("reason", "before"), "repaired")
    return (parsed.withColumnRenamed("reason", "now").withColumnRenamed("before", "reason")
            .withColumn("rt", F.timestamp_seconds("ts")).drop("repaired"))
