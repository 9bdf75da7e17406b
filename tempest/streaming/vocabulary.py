"""How the vocabulary of the line stream grows.

Lines are applied in arrival order. When a window of arrival time is over, its
words are looked up among those of all earlier windows, and the new ones are
added to the table ``words`` with the place of their first occurrence. Counts of
a window that a stop cuts in two are saved and completed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.words import TOKEN_ORDER, tokens
from tempest.streaming.in_order import DELAY_SECONDS, Turn, read_table, start_in_order

WINDOW_SECONDS = 600
COUNTS = "start bigint, word string, n bigint, first struct<received_at: timestamp, line_id: bigint, pos: int>"
WORDS = "word string, line_id bigint, pos int, received_at timestamp, start bigint"
WINDOWS = "start bigint, tokens bigint, distinct_words bigint, new_words bigint"


def _grow(turn: Turn, window_s: int) -> None:
    start = F.floor(F.unix_micros("received_at") / F.lit(window_s * 1_000_000)) * window_s
    fresh = tokens(turn.ready).groupBy(start.alias("start"), "word").agg(F.count("*").alias("n"), F.min(F.struct(*TOKEN_ORDER)).alias("first"))
    counts = fresh.unionByName(turn.before("counts", COUNTS + ", over boolean").where("NOT over").drop("over"))
    counts = counts.groupBy("start", "word").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    over = (F.col("start") + window_s) * 1_000_000 <= F.lit(turn.until_us)
    closed = turn.save("counts", counts.withColumn("over", over), partition_by=("over",)).where("over")

    words = closed.groupBy("word").agg(F.min("first").alias("first"), F.min("start").alias("start")).select(
        "word", "first.line_id", "first.pos", "first.received_at", "start")
    if turn.number:
        known = closed.sparkSession.read.schema(f"{WORDS}, batch bigint").parquet(os.path.join(turn.folder, "words"))
        words = words.join(known.where(F.col("batch") < turn.number).select("word"), "word", "left_anti")
    new = turn.save("words", words).groupBy("start").agg(F.count("*").alias("new_words"))
    totals = closed.groupBy("start").agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct_words"))
    turn.save("windows", totals.join(new, "start", "left").fillna(0, ["new_words"]))


def start_vocabulary(spark: SparkSession, source: str, out_dir: str, checkpoint: str, window_s: int = WINDOW_SECONDS,
                     delay_s: int = DELAY_SECONDS, max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Follow the line files in ``source``; write ``out_dir``/words and /windows as windows of arrival time end."""
    return start_in_order(spark, source, out_dir, checkpoint, lambda turn: _grow(turn, window_s), delay_s,
                          max_files_per_trigger, available_now, table="word_feed")


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first occurrence of every word in the windows that are over."""
    return read_table(spark, out_dir, "words", WORDS).drop("start")


def read_growth(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tokens, distinct and new words of each window that is over, and the vocabulary at its end."""
    # One row per window: a year of ten-minute windows has 52,560.
    vocabulary = F.sum("new_words").over(Window.orderBy("start"))
    return read_table(spark, out_dir, "windows", WINDOWS).select(
        F.timestamp_seconds("start").alias("window_start"), "tokens", "distinct_words", "new_words", vocabulary.alias("vocabulary"))
