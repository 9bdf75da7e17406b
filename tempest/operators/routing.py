"""Filters, routing by label, side outputs and stream merges.

All of these are narrow transformations: they never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH_THRESHOLD = 30.0


def filter_threshold(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Readings strictly hotter than ``threshold``: msg_id, id, temp."""
    return readings.filter(F.col("temp") > F.lit(threshold)).select("msg_id", "id", "temp")


def filter_key(readings: DataFrame, key: str) -> DataFrame:
    """Readings of one sensor id (exact, case-sensitive match)."""
    return readings.filter(F.col("id") == F.lit(key)).select("msg_id", "id", "ts", "temp")


def label_high_low(readings: DataFrame, threshold: float = HIGH_THRESHOLD, name: str = "label") -> DataFrame:
    """Tag each reading 'high' (temp > threshold) or 'low' (30.0 itself is low)."""
    return readings.withColumn(
        name, F.when(F.col("temp") > F.lit(threshold), F.lit("high")).otherwise(F.lit("low")))


def route_split(readings: DataFrame, keep: Iterable[str] = ("high", "low"),
                threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Label readings and keep the selected labels."""
    labelled = label_high_low(readings, threshold)
    return labelled.filter(F.col("label").isin(list(keep))).select("msg_id", "id", "ts", "temp", "label")


def route_side_output(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Main output: high readings with all fields; side output: (id, temp) of the rest."""
    hot = F.col("temp") > F.lit(threshold)
    main = readings.filter(hot).select("msg_id", "id", "ts", "temp")
    side = readings.filter(~hot).select("msg_id", "id", "temp")
    return main, side


def tag_outputs(outputs: dict[str, DataFrame], tag: str) -> DataFrame:
    """Merge differently shaped outputs into one, tagged by output name.

    Columns missing on one side become null, so a (id, temp) side output and a
    full reading can share one result (a co-map of two streams).
    """
    merged = None
    for name, df in outputs.items():
        tagged = df.withColumn(tag, F.lit(name))
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    return merged


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge same-typed inputs, keeping duplicates."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def key_by(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Bring rows with equal keys into the same partition without changing them.

    Grouped operators do this implicitly; use it before per-partition code
    (``mapInPandas``) that must see all rows of a key together.
    """
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def with_processing_time(df: DataFrame, name: str = "pt") -> DataFrame:
    """Add the wall-clock processing time (fixed per micro-batch on streams)."""
    return df.withColumn(name, F.current_timestamp())
