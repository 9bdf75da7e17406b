"""A history of each sensor's temperature as intervals of equal values, from a stream.

Readings are filed by the day of their event time. A micro-batch works out anew
the intervals of the days for which it brings readings, so a late reading
splits, joins or changes them, and later versions of a day replace earlier
ones. Times are whole seconds, so a sensor has at most 86,400 values a day to
put in order, however often it reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.rolling import ARRIVAL, with_previous
from tempest.streaming.in_order import DELAY_SECONDS, Turn, start_in_order

DAY = 86_400
POINTS = "id string, ts bigint, temp double, received_at timestamp, msg_id bigint, day bigint, batch bigint"
STARTS = "id string, ts bigint, temp double, day bigint, batch bigint"


def _correct(turn: Turn) -> None:
    spark = turn.ready.sparkSession
    new = turn.save("points", turn.ready.select("id", "ts", "temp", *ARRIVAL, F.floor(F.col("ts") / DAY).alias("day")), partition_by=("day",))
    days = [row["day"] for row in new.select("day").distinct().collect()]
    points = spark.read.schema(POINTS).parquet(os.path.join(turn.folder, "points")).where(F.col("day").isin(days) & (F.col("batch") <= turn.number))
    values = points.groupBy("day", "id", "ts").agg(F.max_by("temp", F.struct(*ARRIVAL)).alias("temp"))
    before = F.lag("temp").over(Window.partitionBy("day", "id").orderBy("ts"))
    starts = values.withColumn("before", before).where("before IS NULL OR before != temp")
    turn.save("starts", starts.select("id", "ts", "temp", "day"), partition_by=("day",))


def start_history(spark: SparkSession, source: str, out_dir: str, checkpoint: str, delay_s: int = DELAY_SECONDS,
                  max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir``/starts: where each day's intervals of equal temperature begin, by day and version."""
    return start_in_order(spark, source, out_dir, checkpoint, _correct, delay_s, max_files_per_trigger, available_now)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The intervals as corrected so far: id, temp, valid_from, valid_to (null: still valid)."""
    starts = spark.read.schema(STARTS).parquet(os.path.join(out_dir, "starts"))
    newest = starts.groupBy("day").agg(F.max("batch").alias("batch"))
    timed = starts.join(newest, ["day", "batch"]).select("id", "temp", F.timestamp_seconds("ts").alias("valid_from"), F.timestamp_seconds(-F.col("ts")).alias("back"))
    # An interval that goes on over midnight begins once.
    changes = with_previous(timed, {"before": F.col("temp")}, order=["valid_from"]).where("before IS NULL OR before != temp")
    # The next interval is the previous one when time runs backwards.
    return with_previous(changes, {"valid_to": F.col("valid_from")}, order=["back"]).select("id", "temp", "valid_from", "valid_to")
