"""Key ranges: number the range of each key, and lay documents out in key order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a missing id, which sorts before every other.
NO_ID = -(2**63)


def range_index(cuts: Sequence[int], key: Column) -> Column:
    """How many of the sorted ``cuts`` are at or below ``key``: 0 for keys before the first."""
    edges = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def index(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right").astype("int32"))

    return index(key)


def in_key_order(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str,
                 next_first: bool = False) -> DataFrame:
    """Rows (chunk, ahead, id, text), each chunk whole in one partition and sorted.

    Chunks are consecutive ranges of ids, as many as the session has shuffle
    partitions; their bounds come from quantiles of the id column alone, so
    texts are shuffled once. With ``next_first`` each chunk ends with a copy of
    the next chunk's first document, marked ``ahead`` = 1; after the last chunk
    comes the first document of all. A null id sorts first; equal ids go by text.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    found = docs.select(key.alias("key")).agg(
        F.min("key"), F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()
    cuts = sorted({found[0], *found[1]}) if found[0] is not None else [NO_ID]
    keyed = docs.select(key.alias("key"), F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = keyed.withColumn("chunk", range_index(cuts, F.col("key")) - 1).withColumn("ahead", F.lit(0))
    if next_first:
        own = F.struct("chunk", "ahead")
        before = F.struct(F.pmod(F.col("chunk") - 1, F.lit(len(cuts))).alias("chunk"), F.lit(1).alias("ahead"))
        places = F.when(F.col("key").isin(cuts), F.array(own, before)).otherwise(F.array(own))
        keyed = keyed.select("key", "id", "text", F.inline(places))
    return (keyed.repartition(len(cuts), "chunk").sortWithinPartitions("chunk", "ahead", "key", "text")
            .select("chunk", "ahead", "id", "text"))
