"""Grouped aggregates, top-k per key and approximate summaries.

Every aggregate here is decomposable (partial aggregation runs before the
shuffle), so a hot key contributes one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_count(readings: DataFrame, key: str = "id", name: str = "ct") -> DataFrame:
    """Number of rows per key."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_min_max(readings: DataFrame) -> DataFrame:
    """Lowest and highest temperature per sensor."""
    return readings.groupBy("id").agg(F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))


def max_by_id_ts(readings: DataFrame) -> DataFrame:
    """Highest temperature per sensor and second."""
    return readings.groupBy("id", "ts").agg(F.max("temp").alias("max_temp"))


def top_k_per_key(readings: DataFrame, k: int = 2, key: str = "id", value: str = "temp") -> DataFrame:
    """The ``k`` largest values per key with ranks 1..k (repeats keep separate ranks).

    Each partition first keeps only its local top ``k`` per key (a
    ``row_number`` filter that Spark plans as a partial window group limit
    before the shuffle), so at most ``k`` rows per key and partition move.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    ranked = readings.select(key, value).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= F.lit(k)).select(key, value, F.col("rank").cast("int").alias("rank"))


def last_by_arrival(readings: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """Per key, the listed columns of its last-arriving reading."""
    latest = F.max(F.struct(F.col("received_at"), F.col("msg_id"), *[F.col(c) for c in cols]))
    out = readings.groupBy(key).agg(latest.alias("last"))
    return out.select(key, *[F.col(f"last.{c}").alias(c) for c in cols])


def first_by_arrival(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the listed columns of its first row in ``order``."""
    earliest = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__{c}") for c in cols]))
    out = df.groupBy(key).agg(earliest.alias("first"))
    return out.select(key, *[F.col(f"first.__{c}").alias(c) for c in cols])


def approx_quantiles(df: DataFrame, key: str, value, probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per key.

    ``percentile_approx`` keeps a bounded sketch per key and partition; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    names = list(probs)
    q = F.percentile_approx(value_col, [probs[n] for n in names], accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
    return out.select(key, "readings", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
