"""Topic sources: message values as text lines or as parsed readings.

These need Spark's Kafka connector on the classpath; the parsing is the same
as for the sensor feed, so topic readings follow the ingest rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_lines(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "latest", group_id: str | None = None) -> DataFrame:
    """A topic's values as a stream of messages.

    Offsets repeat across a topic's partitions, so ``msg_id`` holds both: the
    partition above bit 48, the offset below it.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select((F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias("msg_id"), F.col("timestamp").alias("received_at"),
                      F.lit("topic").alias("channel"), F.col("value").cast("string").alias("payload"))


def read_topic_readings(spark: SparkSession, bootstrap_servers: str, topic: str,
                        starting_offsets: str = "latest") -> DataFrame:
    """Typed readings decoded from a topic's JSON or CSV messages (invalid ones dropped)."""
    from tempest.operators.ingest import parse_feed

    parsed = parse_feed(read_topic_lines(spark, bootstrap_servers, topic, starting_offsets))
    return parsed.filter(F.col("reason").isNull()).select("msg_id", "received_at", "id", "ts", "temp", "rt")
