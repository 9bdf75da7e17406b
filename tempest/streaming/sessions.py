"""Event-time sessions per sensor on a stream.

Each micro-batch writes the stretches of activity that its own readings form.
Reading the table joins stretches that no gap parts, so a late reading may
lengthen a session or make one of two, and nothing waits for a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.ingest import READING_COLUMNS
from tempest.operators.windows import merge_sessions, partial_sessions
from tempest.streaming.ingest import append_new, follow_messages, read_readings

GAP_SECONDS = 5
STRETCHES = "id string, first timestamp, last timestamp, cnt bigint, min_temp double, max_temp double"


def measures() -> dict[str, tuple[str, Column]]:
    """What is kept of a session: its number of readings and its range of temperatures."""
    return {"cnt": ("count", F.lit(1)), "min_temp": ("min", F.col("temp")), "max_temp": ("max", F.col("temp"))}


def start_sessions(spark: SparkSession, source: str, out_dir: str, checkpoint: str, gap_s: int = GAP_SECONDS,
                   max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the sessions of the feed files in ``source``; write ``out_dir``/readings and /stretches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.where("reason IS NULL").select(*READING_COLUMNS), os.path.join(out_dir, "readings"), batch_id)
        new = read_readings(batch.sparkSession, out_dir, batch_id)
        stretches = partial_sessions(new, ["id"], "rt", gap_s, measures())
        stretches.write.mode("overwrite").parquet(os.path.join(out_dir, "stretches", f"batch={batch_id}"))

    return follow_messages(spark, source, checkpoint, write, max_files_per_trigger, available_now)


def read_sessions(spark: SparkSession, out_dir: str, gap_s: int = GAP_SECONDS) -> DataFrame:
    """The sessions of all readings so far: id, session_start, session_end, cnt, min_temp, max_temp."""
    stretches = spark.read.schema(f"{STRETCHES}, batch bigint").parquet(os.path.join(out_dir, "stretches")).drop("batch")
    return merge_sessions(stretches, ["id"], gap_s, measures())
