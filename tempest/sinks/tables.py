"""Job outputs written as tables in the shared checkpoint folder.

Each output is its own folder of Parquet files, written per batch id with
overwrite, so a re-run of the same batch replaces its own files and the
folder stays append-only across batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.session import new_work_dir
from tempest.sinks.writers import write_batch_files


def write_tables(spark: SparkSession, job: str, outputs: dict[str, DataFrame], batch_id: int = 0) -> dict[str, str]:
    """Write each named output of ``job`` to its own table; return their paths."""
    root = new_work_dir(spark, job)
    paths = {}
    for name, df in outputs.items():
        path = os.path.join(root, name)
        write_batch_files(df, path, batch_id, fmt="parquet")
        paths[name] = path
    return paths


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written output with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_keyed(spark: SparkSession, folder: str, schema: str | T.StructType, key: str, newest: str = "batch") -> DataFrame:
    """The rows of the keyed table in ``folder``: of those with one key, the one with the largest ``newest`` column."""
    fields = spark.createDataFrame([], schema).schema
    written = spark.read.schema(T.StructType([*fields, T.StructField("batch", T.LongType())])).parquet(folder)
    values = [c for c in fields.names if c != key]
    latest = written.groupBy(key).agg(F.max_by(F.struct(*values), newest).alias("last"))
    return latest.select(*[F.col(c) if c == key else F.col(f"last.{c}").alias(c) for c in fields.names])


def upsert_batch(spark: SparkSession, updates: DataFrame, folder: str, batch_id: int, key: str,
                 newest: str = "batch") -> DataFrame:
    """Upsert ``updates`` into the keyed table in ``folder`` and return the table's rows.

    Only the batch's own rows are written. Of the rows with one key the table
    shows that of the latest batch, or the one with the largest ``newest``
    column. Writing a batch id again replaces its rows, so a replay changes
    nothing, whatever came after it.
    """
    write_batch_files(updates, folder, batch_id, fmt="parquet")
    return read_keyed(spark, folder, updates.schema, key, newest)
