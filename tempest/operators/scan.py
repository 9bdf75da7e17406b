"""Ordered scans per key that stay parallel when one key is hot.

Running aggregates ("the maximum so far"), previous-row values and per-key
row numbers depend on a total order within each key. A plain
``Window.partitionBy(key).orderBy(order)`` sorts every row of a key in one
task, so a sensor or word holding a large share of the data becomes one huge
task. The scans here use the classic two-level prefix scan instead:

1. rows are split into *chunks* by a time bucket that is monotone in the
   order, and each (key, chunk) is scanned locally with a window - these
   groups are bounded by the key's rate times the chunk width, however hot
   the key; by default the width is sized from the data so that the hottest
   key has about ``TARGET_ROWS_PER_CHUNK`` rows per chunk, and only busy keys
   are cut: the chunk of any other key's rows is null;
2. one summary row per cut (key, chunk) - a partial aggregate computed before the
   shuffle - is scanned over the chunks of each key to get the carry-in from
   all earlier chunks; this table stays small, however many keys there are;
3. the carry-in is joined back on (key, chunk) and combined with the local
   result.

All three steps are built-in aggregates, windows and an equi-join, so they
run in whole-stage generated code. With no key the same scheme gives a
global prefix over arrival order (for example an event-time watermark).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width: None sizes chunks from the data (``auto_chunk_seconds``).
DEFAULT_CHUNK_SECONDS = None
# Rows per (key, chunk) that automatic sizing aims for at the hottest key.
TARGET_ROWS_PER_CHUNK = 1_000_000
# Length of time over which automatic sizing measures how fast rows come.
RATE_SECONDS = 600
# Width used when the data gives no rate (empty input).
FALLBACK_CHUNK_SECONDS = 3600.0

_CHUNK = "__chunk"


@dataclass(frozen=True)
class ChunkBy:
    """Chunks of a time column, ``seconds`` wide (None: sized from the data).

    With ``busy`` only these values of the key are cut; rows of others have no chunk.
    """

    time_col: str
    seconds: float | None = None
    busy: tuple | None = None


def time_chunk(time_col: str | Column, seconds: float | None):
    """Bucket number of a timestamp column, or a ``ChunkBy`` to size later.

    With ``seconds`` None the width is chosen from the data by the scan that
    receives it, and the rows of keys that one task can handle get null.
    """
    if seconds is None:
        return ChunkBy(time_col)
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(col.cast("timestamp"))
    return F.floor(micros / F.lit(int(seconds * 1_000_000))).cast("long")


def _row_rates(df: DataFrame, keys: list[str], time_col: str):
    """All rows, the most of one key in a stretch of ``RATE_SECONDS``, and the number of stretches with rows."""
    stretch = F.floor(F.unix_micros(F.col(time_col).cast("timestamp")) / F.lit(RATE_SECONDS * 1_000_000))
    counted = df.groupBy(*keys, stretch.alias("__stretch")).agg(F.count(F.lit(1)).alias("__n"))
    return counted.agg(F.sum("__n").alias("rows"), F.max("__n").alias("most"),
                       F.approx_count_distinct("__stretch").alias("stretches")).first()


def _chunk_seconds(df: DataFrame, rates, target_rows: int, chunks_per_core: int) -> float:
    if not rates["most"]:
        return FALLBACK_CHUNK_SECONDS
    cores = df.sparkSession.sparkContext.defaultParallelism
    by_rows = target_rows * RATE_SECONDS / rates["most"]
    by_spread = rates["stretches"] * RATE_SECONDS / (chunks_per_core * cores)
    return max(1.0, min(by_rows, by_spread))


def auto_chunk_seconds(df: DataFrame, keys: list[str], time_col: str,
                       target_rows: int = TARGET_ROWS_PER_CHUNK, chunks_per_core: int = 4) -> float:
    """Chunk width from the data: bounded rows per chunk, enough chunks to spread.

    Rows are counted by key and stretch of ``RATE_SECONDS`` (partially
    aggregated before the shuffle). The width puts at most about
    ``target_rows`` of the busiest key's busiest stretch in one chunk, and cuts
    the stretches that hold rows into at least ``chunks_per_core`` chunks per
    core, so that a scan without keys (or with few keys) still runs in
    parallel. Single rows far off in time change neither. Only three numbers
    reach the driver.
    """
    return _chunk_seconds(df, _row_rates(df, keys, time_col), target_rows, chunks_per_core)


def sized_chunks(df: DataFrame, keys: list[str], time_col: str, target_rows: int = TARGET_ROWS_PER_CHUNK,
                 chunks_per_core: int = 4) -> ChunkBy:
    """Chunks with a width sized from the data.

    With one key column only busy keys are cut, those with more than
    ``target_rows`` rows or more than a chunk's even share of all rows. There
    are few of them, however many keys exist.
    """
    rates = _row_rates(df, keys, time_col)
    seconds = _chunk_seconds(df, rates, target_rows, chunks_per_core)
    if len(keys) != 1:
        return ChunkBy(time_col, seconds)
    share = (rates["rows"] or 0) / (chunks_per_core * df.sparkSession.sparkContext.defaultParallelism)
    sizes = df.groupBy(F.col(keys[0]).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    busy = sizes.where((F.col("n") > min(target_rows, share)) & F.col("key").isNotNull()).collect()
    return ChunkBy(time_col, seconds, tuple(row["key"] for row in busy))


def chunk_column(df: DataFrame, keys: list[str], chunk) -> Column:
    """Resolve a chunk given as a column or as ``ChunkBy`` into a column."""
    if isinstance(chunk, ChunkBy):
        sized = chunk if chunk.seconds else sized_chunks(df, keys, chunk.time_col)
        column = time_chunk(sized.time_col, sized.seconds)
        return column if sized.busy is None else F.when(F.col(keys[0]).isin(*sized.busy), column)
    return chunk


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` in count, sum, max, min.

    ``max`` and ``min`` accept struct expressions, which order
    lexicographically; ``max(struct(temp, -arrival, ...))`` is an arg-max with
    a deterministic tie rule and ``min(struct(arrival, value))`` is "first".
    ``exclusive`` leaves the current row out (a running value "before" it).
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


@dataclass(frozen=True)
class Previous:
    """The value of ``expr`` on the previous row of the same key (or null)."""

    name: str
    expr: Column


def _local_agg(kind: str, expr: Column) -> Column:
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    raise ValueError(f"unknown running kind {kind!r}")


def _carry_agg(kind: str, col: Column) -> Column:
    # Combining chunk totals: counts and sums add, extremes stay extremes.
    return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[kind](col)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
               running: list[Running] = (), previous: list[Previous] = (),
               range_frame: bool = False) -> DataFrame:
    """Add running aggregates and previous-row values per key in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key (a time
    bucket of the leading order column, from ``time_chunk``; a ``ChunkBy``
    without a width is sized from the data). ``order`` must be unique per key
    unless ``range_frame`` is set, in which case rows with an equal (single)
    order value share their result, as a SQL ``RANGE`` frame does; ties must
    then fall in one chunk, which holds when the chunk is derived from that
    order column.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    part = keys + [_CHUNK]
    if isinstance(chunk, ChunkBy) and not chunk.seconds:
        chunk = sized_chunks(df, keys, chunk.time_col)
    base = df.withColumn(_CHUNK, chunk_column(df, keys, chunk))

    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    if range_frame:
        inclusive = w_local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        inclusive = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w_local.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = []
    for r in running:
        frame = before if r.exclusive else inclusive
        local_cols.append(_local_agg(r.kind, r.expr).over(frame).alias(f"__l_{r.name}"))
    order_struct = F.struct(*order_cols)
    for p in previous:
        local_cols.append(F.lag(F.struct(p.expr.alias("v"))).over(w_local).alias(f"__l_{p.name}"))
    local = base.select("*", *local_cols)

    # One summary row per (key, chunk): partial aggregation happens before
    # the shuffle, so even a hot key contributes one row per chunk.
    summary_aggs = []
    for r in running:
        summary_aggs.append(_local_agg(r.kind, r.expr).alias(f"__t_{r.name}"))
    for p in previous:
        summary_aggs.append(F.max(F.struct(order_struct.alias("o"), p.expr.alias("v"))).alias(f"__t_{p.name}"))
    if not summary_aggs:
        return local.drop(_CHUNK)
    # Picking busy keys by their value lets Spark leave out all others early.
    busy = chunk.busy if isinstance(chunk, ChunkBy) else None
    cut = base if busy is None else base.filter(F.col(keys[0]).isin(*busy))
    summary = cut.groupBy(*part).agg(*summary_aggs)

    w_chunks = Window.partitionBy(*keys).orderBy(_CHUNK) if keys else Window.orderBy(_CHUNK)
    earlier = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [_carry_agg(r.kind, F.col(f"__t_{r.name}")).over(earlier).alias(f"__c_{r.name}")
                  for r in running]
    carry_cols += [F.lag(F.col(f"__t_{p.name}.v")).over(w_chunks).alias(f"__c_{p.name}")
                   for p in previous]
    carry = summary.select(*part, *carry_cols)

    joined = local.join(carry, on=part, how="left")
    out_cols = []
    for r in running:
        out_cols.append(_combine(r.kind, F.col(f"__c_{r.name}"), F.col(f"__l_{r.name}")).alias(r.name))
    for p in previous:
        first_in_chunk = F.col(f"__l_{p.name}").isNull()
        out_cols.append(F.when(first_in_chunk, F.col(f"__c_{p.name}"))
                        .otherwise(F.col(f"__l_{p.name}.v")).alias(p.name))
    helper = [c for c in joined.columns if c.startswith("__")]
    return joined.select(*[c for c in joined.columns if c not in helper], *out_cols)
