"""Jobs over the raw word feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.functions.text import caseless_form
from tempest.operators import windows, words
from tempest.session import computed_once, ship_library
from tempest.sources.feeds import read_word_feed

WORD_WINDOW_APPLY_SCHEMA = ("word string, window_start timestamp, window_end timestamp, "
                            "cnt bigint, line_ids array<bigint>")


def load_tokens(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Tokens of every word line in ``data_dir``; ``materialize`` splits the lines once for jobs that scan them in order."""
    toks = words.tokens(read_word_feed(spark, data_dir))
    return computed_once(toks) if materialize else toks


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tokens(spark, data_dir).select("line_id", "pos", "word", "received_at")


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count(load_tokens(spark, data_dir))


def word_count_without_stopword(spark: SparkSession, data_dir: str, stop: str = "hello") -> DataFrame:
    toks = load_tokens(spark, data_dir).filter(F.col("word") != F.lit(stop))
    return words.word_count(toks)


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.rolling_word_count(load_tokens(spark, data_dir, materialize=True))


def distinct_words_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.first_seen(load_tokens(spark, data_dir))


def topic_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the topic channel's comma-separated lines."""
    toks = load_tokens(spark, data_dir).filter(F.col("channel") == F.lit("topic"))
    return words.word_count(toks)


def word_tumble_proctime(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_tokens(spark, data_dir), ["word"], "received_at", 10)


def word_slide_proctime(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(load_tokens(spark, data_dir), ["word"], "received_at", 5, 2)


def word_session_proctime(spark: SparkSession, data_dir: str) -> DataFrame:
    # Tokens of one line share a time: pre-aggregate them before sessionizing.
    per_time = computed_once(load_tokens(spark, data_dir).groupBy("word", "received_at").agg(F.count(F.lit(1)).alias("n")))
    out = windows.sessions(per_time, ["word"], "received_at", 5, {"cnt": ("sum", F.col("n"))})
    return out.select("word", "session_start", "session_end", F.col("cnt").cast("long").alias("cnt"))


def word_count_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.count_tumble(load_tokens(spark, data_dir, materialize=True), ["word"], words.TOKEN_ORDER, "received_at", 5, [
        F.max_by(F.struct("line_id", "pos"), "__n").alias("last")])
    return out.select("word", "window_no", "cnt", F.col("last.line_id").alias("line_id"),
                      F.col("last.pos").alias("pos"))


def word_count_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.count_slide(load_tokens(spark, data_dir, materialize=True), ["word"], words.TOKEN_ORDER, "received_at", 5, 2, [
        F.max_by(F.struct("line_id", "pos"), "__n").alias("last")])
    return out.select("word", "n", "cnt", F.col("last.line_id").alias("line_id"), F.col("last.pos").alias("pos"))


def count_and_lines(key, window, pdf):
    """Per-window user function: token count and the distinct line ids seen."""
    line_ids = sorted(set(pdf["line_id"].tolist()))
    return [(key[0], window[0], window[1], len(pdf), line_ids)]


def word_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = load_tokens(spark, data_dir).select("word", "received_at", "line_id")
    return windows.window_apply(toks, ["word"], "received_at", 10, count_and_lines, WORD_WINDOW_APPLY_SCHEMA)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = load_tokens(spark, data_dir)
    out = toks.groupBy(F.window("received_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("word", 0.02).alias("approx_words"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "tokens", "approx_words")


def top_words_by_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each 10-minute arrival window, each with its count in the window before."""
    start = F.window("received_at", "10 minutes")["start"]
    counts = load_tokens(spark, data_dir).groupBy(start.alias("window_start"), "word").agg(F.count("*").alias("cnt"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("cnt"), "word")))
    before = counts.select((F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_start"), "word",
                           F.col("cnt").alias("prev_cnt"))
    return (ranked.where(F.col("rank") <= k).join(before, ["window_start", "word"], "left")
            .select("window_start", "rank", "word", "cnt", F.coalesce("prev_cnt", F.lit(0)).alias("prev_cnt")))


def word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per word, its spellings merged across case and Unicode form.

    ``entry`` is the most frequent spelling, of equally frequent ones the first
    in code point order. Tokens are split at white space first.
    """
    ship_library(spark)
    spelling = F.explode(F.split("word", "[ \\t\\r\\n]+")).alias("spelling")
    pieces = load_tokens(spark, data_dir).select("line_id", "received_at", spelling).where("spelling != ''")
    by_line = pieces.groupBy("spelling", "line_id").agg(F.count("*").alias("n"), F.min("received_at").alias("at"))
    by_line = computed_once(by_line.withColumn("word", caseless_form("spelling")))
    spellings = by_line.groupBy("word", "spelling").agg(F.sum("n").alias("n"), F.min("at").alias("at"))
    entries = spellings.groupBy("word").agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("entry"), F.sum("n").alias("cnt"),
        F.count("*").alias("spellings"), F.min("at").alias("first_seen"))
    lines = by_line.select("word", "line_id").distinct().groupBy("word").agg(F.count("*").alias("lines"))
    return entries.join(lines, "word").select("entry", "cnt", "spellings", "lines", "first_seen")
