"""Jobs that run as Structured Streaming queries over the feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.session import new_work_dir
from tempest.sinks.tables import upsert_batch
from tempest.streaming import ingest as stream_ingest
from tempest.streaming import word_count as stream_words


def feed_glob(data_dir: str, name: str) -> str:
    """A file-source path that matches one table file of ``data_dir``.

    The streaming file source needs a folder or a glob; a one-character
    class turns the table's own path into a glob that matches only it.
    """
    return os.path.join(data_dir, f"{name}.[p]arquet")


def sensor_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run streaming ingest over the whole feed; return the readings table."""
    work_dir = work_dir or new_work_dir(spark, "sensor_ingest")
    out, ckpt = os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint")
    query = stream_ingest.start_ingest(spark, feed_glob(data_dir, "sensor_feed"), out, ckpt,
                                       max_files_per_trigger=None)
    query.awaitTermination()
    return stream_ingest.read_readings(spark, out)


def quarantine_replay(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Readings recovered from the ingest job's quarantine by repairing separators and date-string times.

    They move from the quarantine to the readings table. With a ``work_dir``
    that has been replayed before, only what is left is tried again.
    """
    work_dir = work_dir or new_work_dir(spark, "quarantine_replay")
    sensor_ingest(spark, data_dir, work_dir)
    return stream_ingest.replay_quarantine(spark, os.path.join(work_dir, "out"))


def _topic_word_counts(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Run the streaming word count over the topic channel, or continue it; return the upserted table."""
    out, ckpt = os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoint")
    query = stream_words.start_word_count(spark, feed_glob(data_dir, "word_feed"), out, ckpt,
                                          max_files_per_trigger=None, channel="topic")
    query.awaitTermination()
    return stream_words.current_counts(spark, out)


def word_count_to_index(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One search-index document per topic word, replaced as its count rises.

    Documents are written as JSON bodies, {"id": word, "sumCount": n}, to the
    table ``index`` of ``work_dir``. Returns them read back: doc_id (the word),
    id, sumCount. A run with the same ``work_dir`` continues the counts.
    """
    work_dir = work_dir or new_work_dir(spark, "word_index")
    counts = _topic_word_counts(spark, data_dir, work_dir)
    body = F.to_json(F.struct(F.col("word").alias("id"), F.col("cnt").alias("sumCount")))
    index = upsert_batch(spark, counts.select(F.col("word").alias("doc_id"), body.alias("body")),
                         os.path.join(work_dir, "index"), 1, "doc_id")
    return index.select("doc_id", F.inline(F.array(F.from_json("body", "id string, sumCount bigint"))))


def word_count_to_db(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The word table (id primary key, ct) after upserting the streaming topic counts.

    A run with the same ``work_dir`` continues where the last one stopped and
    counts only lines that are new.
    """
    counts = _topic_word_counts(spark, data_dir, work_dir or new_work_dir(spark, "word_db"))
    return counts.select(F.col("word").alias("id"), F.col("cnt").alias("ct"))
