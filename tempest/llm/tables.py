"""Intermediate tables in the cluster's shared folder, and stable word hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.session import new_work_dir, ship_library

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_IDS = 2_000_000
#: Bytes of documents that a Python worker gets at once, unless one document is longer.
BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import the library, and hand them documents in small batches.

    A batch is held several times over, by the executor and its worker. At
    Spark's default of 64 MB a task's whole input can be one batch. The setting
    stays with the session, as Spark reads it when a result is computed.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def save_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later stages then start from files that survive the loss of executors, and
    what made them runs once.
    """
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def few(ids: DataFrame) -> DataFrame:
    """A table of ids, marked for broadcast if its counted size allows it; else joins shuffle it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


class WordHashes(dict):
    """64-bit hashes of byte strings, equal in every process, computed once per word.

    The table is emptied when it outgrows ``limit`` words, so memory stays
    bounded whatever the vocabulary.
    """

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
