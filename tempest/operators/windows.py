"""Time, session and count windows per key.

Time windows are ``[start, end)`` with starts at multiples of the slide from
the epoch; empty windows emit nothing. Sessions end at their last event plus
the gap; events exactly one gap apart share a session. Count windows number
each key's rows in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.grouped import map_sorted_groups
from tempest.operators.scan import DEFAULT_CHUNK_SECONDS, Running, chunk_column, keyed_scan, time_chunk

_US = 1_000_000


def _seconds(text_or_number) -> int:
    return int(text_or_number)


def window_counts(df: DataFrame, keys: list[str], time_col: str, size_s: int, slide_s: int | None = None,
                  aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate per key and time window (tumbling, or sliding when slide < size).

    Uses Spark's built-in window assignment, which copies each row into
    ``ceil(size / slide)`` windows before a partial (map-side) aggregation.
    Returns keys, window_start, window_end and the aggregates (default ``cnt``).
    """
    aggs = aggs or [F.count(F.lit(1)).alias("cnt")]
    if slide_s and slide_s != size_s:
        if slide_s > size_s:
            return gapped_window_counts(df, keys, time_col, size_s, slide_s, aggs)
        win = F.window(time_col, f"{size_s} seconds", f"{slide_s} seconds")
    else:
        win = F.window(time_col, f"{size_s} seconds")
    out = df.groupBy(*keys, win.alias("w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "w")]
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def gapped_window_counts(df: DataFrame, keys: list[str], time_col: str, size_s: int, slide_s: int,
                         aggs: list[Column] | None = None) -> DataFrame:
    """Windows of ``size_s`` starting every ``slide_s`` > ``size_s`` seconds.

    Spark's ``window`` rejects a slide larger than the size. Each row lies in
    at most one such window: the one starting at the last multiple of the
    slide, if the row is less than ``size_s`` past it; other rows count
    nowhere.
    """
    aggs = aggs or [F.count(F.lit(1)).alias("cnt")]
    us = F.unix_micros(F.col(time_col))
    start_us = F.floor(us / F.lit(slide_s * _US)) * F.lit(slide_s * _US)
    placed = (df.withColumn("__start_us", start_us)
              .filter(us - F.col("__start_us") < F.lit(size_s * _US)))
    out = placed.groupBy(*keys, "__start_us").agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "__start_us")]
    return out.select(*keys, F.timestamp_micros("__start_us").alias("window_start"),
                      F.timestamp_micros(F.col("__start_us") + F.lit(size_s * _US)).alias("window_end"), *rest)


def sessions(df: DataFrame, keys: list[str], time_col: str, gap_s: int,
             partial_aggs: dict[str, tuple[str, Column]],
             chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Gap-based sessions per key with combinable aggregates.

    ``partial_aggs`` maps an output name to (kind, expression) with kind in
    count, sum, min, max. Returns keys, session_start, session_end and the
    aggregates.

    Sessions are built in two levels so a hot key is not sorted in one task:
    first within (key, time chunk) with Spark's session windows, then the
    partial sessions - at most one per session per chunk - are merged along
    each key where the gap to those before is at most ``gap_s``.
    """
    return merge_sessions(partial_sessions(df, keys, time_col, gap_s, partial_aggs, chunk_seconds), keys, gap_s, partial_aggs)


def partial_sessions(df: DataFrame, keys: list[str], time_col: str, gap_s: int, partial_aggs: dict[str, tuple[str, Column]],
                     chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Sessions within each key and time chunk: keys, first, last and the aggregates."""
    first_level = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    chunked = df.withColumn("__chunk", chunk_column(df, keys, time_chunk(time_col, chunk_seconds)))
    partial = chunked.groupBy(*keys, "__chunk", F.session_window(time_col, f"{gap_s} seconds").alias("sw")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"),
        *[first_level[k](e).alias(n) for n, (k, e) in partial_aggs.items()])
    return partial.drop("__chunk", "sw")


def merge_sessions(partial: DataFrame, keys: list[str], gap_s: int, partial_aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Join the partial sessions of each key that no gap parts; they may overlap and come from different inputs."""
    combine = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    w = Window.partitionBy(*keys).orderBy("first")
    active_until = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = partial.withColumn(
        "__new", F.when(active_until.isNull() | (F.col("first") > active_until + F.expr(f"INTERVAL {gap_s} SECONDS")), 1)
        .otherwise(0))
    numbered = starts.withColumn("__sno", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "__sno").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"),
        *[combine[k](F.col(n)).alias(n) for n, (k, _) in partial_aggs.items()])
    return merged.select(*keys, "session_start", "session_end", *partial_aggs.keys())


def count_tumble(df: DataFrame, keys: list[str], order: list[str], time_col: str, size: int,
                 aggs: list[Column], chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Complete groups of ``size`` consecutive rows per key (tail dropped).

    Rows are numbered per key in ``order``; rows n = size*k+1 .. size*k+size
    form window ``window_no`` = k. Grouping by (key, window_no) spreads a hot
    key over many groups of ``size`` rows.
    """
    numbered = keyed_scan(df, keys, order, time_chunk(time_col, chunk_seconds),
                          running=[Running("__n", "count", F.lit(1))])
    grouped = numbered.withColumn("window_no", F.floor((F.col("__n") - 1) / F.lit(size)).cast("long")) \
        .groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("cnt"), F.max("__n").alias("__last_n"), *aggs)
    return grouped.filter(F.col("cnt") == F.lit(size)).drop("__last_n")


def count_slide(df: DataFrame, keys: list[str], order: list[str], time_col: str, size: int, slide: int,
                aggs: list[Column], chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """At every ``slide``-th row of a key, aggregate its last ``size`` rows or fewer.

    Row n belongs to the windows fired at rows m = n .. n+size-1 with
    m % slide == 0. Each row is copied into those (at most ceil(size/slide))
    windows and grouped by (key, m); a window is kept only when row m itself
    exists. Output has ``n`` = m and ``cnt``.
    """
    numbered = keyed_scan(df, keys, order, time_chunk(time_col, chunk_seconds),
                          running=[Running("__n", "count", F.lit(1))])
    n = F.col("__n")
    first_m = F.ceil(n / F.lit(slide)) * F.lit(slide)
    targets = F.sequence(first_m.cast("long"), (n + F.lit(size - 1)).cast("long"), F.lit(slide).cast("long"))
    exploded = numbered.withColumn("n", F.explode(
        F.when(first_m <= n + F.lit(size - 1), targets).otherwise(F.array().cast("array<bigint>"))))
    grouped = exploded.groupBy(*keys, "n").agg(F.count(F.lit(1)).alias("cnt"), F.max("__n").alias("__last"), *aggs)
    return grouped.filter(F.col("__last") == F.col("n")).drop("__last")


def window_apply(df: DataFrame, keys: list[str], time_col: str, size_s: int,
                 fn: Callable, schema: T.StructType | str) -> DataFrame:
    """Call a user function once per key and tumbling window with all its rows.

    ``fn(key, window, pdf)`` receives the key tuple, ``(start, end)`` and a
    pandas DataFrame of the group's rows, and returns a pandas DataFrame with
    ``schema``. Groups are bounded by the key's rate times the window size.
    Project the input to the columns ``fn`` needs before calling this.
    """
    win = F.window(time_col, f"{size_s} seconds")
    framed = df.withColumn("window_start", win.start).withColumn("window_end", win.end)
    group_cols = [*keys, "window_start", "window_end"]

    def run(key, pdf):
        k = key[:len(keys)]
        window = (key[len(keys)], key[len(keys) + 1])
        return fn(k, window, pdf)

    return map_sorted_groups(framed, group_cols, [time_col], run, schema)
