"""User-defined functions, registered for SQL and usable from DataFrames.

The defaults stay inside the JVM: the scalar function is a SQL function and
the aggregate's accumulation runs as built-in partial aggregation. Python
forms (a pandas scalar UDF and a table function) are provided for callers
whose logic has no built-in equivalent.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from tempest.session import ship_library

ID_LENGTH_FUNCTION = "id_len"
AVG_MERGE_FUNCTION = "avg_merge"


def register_id_length(spark: SparkSession, name: str = ID_LENGTH_FUNCTION) -> str:
    """Register ``name(s STRING) -> INT``: length of a string in code points."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return name


@pandas_udf(T.IntegerType())
def string_length_py(s: pd.Series) -> pd.Series:
    """Python (Arrow-batched) form of the string length function."""
    return s.str.len().astype("Int32")


@pandas_udf(T.DoubleType())
def avg_merge(sums: pd.Series, counts: pd.Series) -> float:
    """User aggregate of averages: merge (sum, count) accumulators, return the mean."""
    total = counts.sum()
    return float(sums.sum() / total) if total else float("nan")


def register_avg_merge(spark: SparkSession, name: str = AVG_MERGE_FUNCTION) -> str:
    """Register the accumulator-merging average aggregate for SQL."""
    spark.udf.register(name, avg_merge)
    return name


def user_average(df: DataFrame, key: str, value: str, salts: int = 32) -> DataFrame:
    """Per key: ``cnt`` and ``avg_<value>`` through the user aggregate.

    Accumulate: built-in ``sum``/``count`` per (key, salt) - partial
    aggregation before the shuffle, so a hot key is split ``salts`` ways.
    Merge and get the value: the registered ``avg_merge`` over at most
    ``salts`` accumulator rows per key.
    """
    ship_library(df.sparkSession)
    salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(salts)
    parts = df.groupBy(key, salt.alias("__salt")).agg(
        F.sum(value).alias("__sum"), F.count(F.lit(1)).alias("__cnt"))
    # A pandas aggregate cannot share one aggregation with built-ins; the
    # count comes from a second grouping of the same (small) partial table.
    counts = parts.groupBy(key).agg(F.sum("__cnt").alias("cnt"))
    means = parts.groupBy(key).agg(avg_merge("__sum", "__cnt").alias(f"avg_{value}"))
    return counts.join(means, key).select(key, "cnt", f"avg_{value}")


@udtf(returnType="pos: int, word: string, len: int")
class SplitPieces:
    """Table function: the pieces of a string split on a separator, with lengths.

    Trailing empty pieces are dropped, leading and inner ones kept.
    """

    def eval(self, text: str, sep: str = "_"):
        if text is None:
            return
        parts = [""] if text == "" else text.split(sep)
        while text != "" and parts and parts[-1] == "":
            parts.pop()
        for i, piece in enumerate(parts):
            yield i, piece, len(piece)


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> str:
    spark.udtf.register(name, SplitPieces)
    return name


def call(name: str, *cols: Column) -> Column:
    """Call a registered function from the DataFrame API."""
    return F.call_function(name, *cols)
