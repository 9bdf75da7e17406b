"""Per-key running results in arrival order, one output row per input row.

Arrival order is ``(received_at, msg_id)``. All operators are built on
``keyed_scan`` so a hot key is spread over time chunks instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.operators.scan import DEFAULT_CHUNK_SECONDS, Previous, Running, keyed_scan, time_chunk

ARRIVAL = ["received_at", "msg_id"]


def arrival_key() -> list[Column]:
    """Struct fields that order readings by arrival."""
    return [F.col("received_at"), F.col("msg_id")]


def _scan(readings: DataFrame, running=(), previous=(), keys=("id",), order=ARRIVAL,
          chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS, time_col: str = "received_at") -> DataFrame:
    return keyed_scan(readings, list(keys), list(order), time_chunk(time_col, chunk_seconds),
                      running=list(running), previous=list(previous))


def rolling_max(readings: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Running maximum temperature; ``ts`` stays the key's first reading's ts."""
    first = F.struct(*arrival_key(), F.col("ts").alias("ts"))
    out = _scan(readings, running=[Running("first", "min", first), Running("max_temp", "max", F.col("temp"))],
                chunk_seconds=chunk_seconds)
    return out.select("msg_id", "id", F.col("first.ts").alias("ts"), "max_temp")


def rolling_max_by(readings: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The whole reading holding the running maximum; the earliest wins ties."""
    best = F.struct(
        F.col("temp").alias("temp"),
        (-F.unix_micros("received_at")).alias("neg_at"),
        (-F.col("msg_id")).alias("neg_msg"),
        F.col("msg_id").alias("msg_id"),
        F.col("ts").alias("ts"),
    )
    out = _scan(readings, running=[Running("best", "max", best)], chunk_seconds=chunk_seconds)
    return out.select("msg_id", "id", F.col("best.msg_id").alias("max_msg_id"),
                      F.col("best.ts").alias("ts"), F.col("best.temp").alias("temp"))


def rolling_reduce(readings: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Running fold keeping the current ts and the highest temperature so far."""
    out = _scan(readings, running=[Running("max_temp", "max", F.col("temp"))], chunk_seconds=chunk_seconds)
    return out.select("msg_id", "id", "ts", F.col("max_temp").alias("temp"))


def over_arrival(readings: DataFrame, chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Running count and maximum per id in arrival (processing-time) order."""
    out = _scan(readings, running=[Running("cnt", "count", F.lit(1)), Running("max_temp", "max", F.col("temp"))],
                chunk_seconds=chunk_seconds)
    return out.select("msg_id", "id", F.col("received_at").alias("pt"), "cnt", "max_temp")


def with_arrival_number(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                        name: str = "n", chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``."""
    return keyed_scan(df, keys, order, time_chunk(time_col, chunk_seconds),
                      running=[Running(name, "count", F.lit(1))])


def with_previous(readings: DataFrame, cols: dict[str, Column], keys=("id",), order=ARRIVAL,
                  chunk_seconds: float | None = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add the previous row's values (per key, in ``order``, which starts with a time) as new columns."""
    return _scan(readings, previous=[Previous(n, c) for n, c in cols.items()], keys=keys, order=order,
                 chunk_seconds=chunk_seconds, time_col=order[0])
