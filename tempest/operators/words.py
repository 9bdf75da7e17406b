"""Word streams: tokenizing lines and counting words.

Tokens follow the line's channel separator (one space on the file channel, a
comma on the topic) with Java ``String.split`` rules: trailing empty tokens
are dropped, leading and inner ones kept; nothing is trimmed or folded.
Token arrival order is ``(received_at, line_id, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions.text import java_split
from tempest.sources.feeds import spread_small_input
from tempest.operators.scan import DEFAULT_CHUNK_SECONDS, Running, keyed_scan, time_chunk

TOKEN_ORDER = ["received_at", "line_id", "pos"]
CHANNEL_SEPARATORS = {"file": " ", "topic": ","}


def split_line(text: Column, channel: Column) -> Column:
    """The tokens of a line, split at its channel's separator: ' ' for file, ',' for topic; null for other channels."""
    return F.coalesce(*[F.when(channel == F.lit(name), java_split(text, sep)) for name, sep in CHANNEL_SEPARATORS.items()])


def tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per token: line_id, pos (0-based), word, received_at (plus channel)."""
    split = split_line(F.col(text_col), F.col("channel"))
    lines = spread_small_input(lines, "line_id")
    return lines.select("line_id", "received_at", "channel", F.posexplode(split).alias("pos", "word")) \
        .select("line_id", F.col("pos").cast("int").alias("pos"), "word", "received_at", "channel")


def word_count(toks: DataFrame) -> DataFrame:
    """Final count per distinct word (exact strings)."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def rolling_word_count(toks: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each token with its word's running count in token arrival order."""
    out = keyed_scan(toks, ["word"], TOKEN_ORDER, time_chunk("received_at", chunk_seconds),
                     running=[Running("running", "count", F.lit(1))])
    return out.select("line_id", "pos", "word", "running")


def first_seen(toks: DataFrame) -> DataFrame:
    """The earliest token of each distinct word, with its line's arrival time."""
    first = F.min(F.struct("received_at", "line_id", "pos"))
    out = toks.groupBy("word").agg(first.alias("f"))
    return out.select("word", F.col("f.line_id").alias("line_id"), F.col("f.pos").alias("pos"),
                      F.col("f.received_at").alias("received_at"))
