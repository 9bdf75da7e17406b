"""Readers for the raw feeds and stores the jobs consume.

Every reader passes an explicit schema and selects only the declared columns,
so Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw sensor messages: one row per delivery, payload as received.
SENSOR_FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Raw word lines: space-separated on the file channel, comma-separated on the topic.
WORD_FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Database table of reading counts, keyed by sensor id.
COUNT_STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ct", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Key-value hash of each sensor's latest temperature as text.
LATEST_TEMP_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

_SCHEMAS = {
    "sensor_feed": SENSOR_FEED_SCHEMA,
    "word_feed": WORD_FEED_SCHEMA,
    "count_store": COUNT_STORE_SCHEMA,
    "latest_temp": LATEST_TEMP_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    schema = _SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.names)


def read_sensor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_feed")


def read_word_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_feed")


def read_count_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_store")


def read_latest_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "latest_temp")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of a known table as a stream.

    New files dropped into the folder are picked up by later triggers; the
    file source records what it has read in the query's checkpoint, so a
    restarted query resumes where it stopped.
    """
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread_small_input(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a batch input that arrives in fewer splits than there are cores.

    A feed stored as one small file is a single split, so its (CPU-heavy)
    parsing would run in one task. Spreading by ``key`` (the message or line
    id) also pre-partitions the rows for the deduplication that follows,
    which groups by columns including the key, so that step needs no
    exchange of its own. Large inputs arrive in many splits and are returned
    unchanged.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the input as is.
        return df
    if splits < cores:
        return df.repartition(cores, key)
    return df
