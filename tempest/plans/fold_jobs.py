"""Jobs over the sensor feed that apply folds, which callers may replace with their own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.folds import Fold, Smoothing, Spread, TopTwo, changelog, fold_groups, running_fold, step_through
from tempest.operators.rolling import ARRIVAL, with_previous
from tempest.operators.scan import DEFAULT_CHUNK_SECONDS
from tempest.plans.sensor_jobs import load_readings

HOUR = 3600


def smoothed_temp(spark: SparkSession, data_dir: str, fold: Fold | Callable[[object, object], float] = Smoothing("temp", 0.1)) -> DataFrame:
    """After every reading, the sensor's exponentially smoothed temperature in arrival order.

    ``fold`` may be another fold with one result ``smoothed``, or any function
    that makes a sensor's new value from the one before (None at first) and
    the next reading.
    """
    readings = load_readings(spark, data_dir, materialize=True).select("msg_id", "id", "ts", "temp", "received_at")
    if isinstance(fold, Fold):
        found = running_fold(readings, ["id"], ARRIVAL, fold)
    else:
        found = step_through(readings, ["id"], ARRIVAL, fold, "smoothed double")
    return found.select("msg_id", "id", "ts", "temp", "smoothed")


def holding_times(readings: DataFrame, max_hold: int) -> DataFrame:
    """(id, hour, seconds, temp): how long each temperature held, cut at full hours.

    A temperature holds until the sensor's next event time, ``max_hold``
    seconds at most. Of readings with equal times the last to arrive counts.
    """
    last = readings.groupBy("id", "ts").agg(F.max_by("temp", F.struct("received_at", "msg_id")).alias("temp"))
    # The next event time is the previous one when time runs backwards.
    backwards = last.withColumn("back", F.timestamp_seconds(-F.col("ts")))
    following = with_previous(backwards, {"next_ts": F.col("ts")}, order=["back"], chunk_seconds=DEFAULT_CHUNK_SECONDS)
    end = F.least(F.col("ts") + max_hold, F.coalesce("next_ts", F.col("ts") + max_hold))
    hours = F.sequence(F.floor(F.col("ts") / HOUR), F.floor((end - 1) / HOUR))
    held = following.withColumn("end", end).withColumn("hour", F.explode(hours))
    seconds = F.least("end", (F.col("hour") + 1) * HOUR) - F.greatest("ts", F.col("hour") * HOUR)
    return held.select("id", "hour", seconds.alias("seconds"), "temp")


def hourly_weighted_temps(spark: SparkSession, data_dir: str, max_hold: int = 600, fold: Fold = Spread("temp", "seconds")) -> DataFrame:
    """Time-weighted average temperature and its spread per sensor and hour.

    With another ``fold`` over (id, hour, seconds, temp), its results come
    back under their own names.
    """
    held = holding_times(load_readings(spark, data_dir, materialize=True), max_hold)
    found = fold_groups(held, ["id", "hour"], fold).withColumn("hour_start", F.timestamp_seconds(F.col("hour") * HOUR))
    if not isinstance(fold, Spread):
        return found.drop("hour")
    return found.select("id", "hour_start", F.round("weight").cast("long").alias("covered_s"), F.col("mean").alias("avg_temp"),
                        F.col("deviation").alias("sd_temp"), F.col("low").alias("min_temp"), F.col("high").alias("max_temp"))


def top2_changelog(spark: SparkSession, data_dir: str, fold: Fold = TopTwo("temp")) -> DataFrame:
    """The two highest temperatures per sensor as a retraction changelog in arrival order."""
    readings = load_readings(spark, data_dir, materialize=True).select("msg_id", "id", "received_at", "temp")
    changes = changelog(readings, ["id"], ARRIVAL, fold)
    return changes.select("msg_id", "is_add", "id", "rank", F.col("value").alias("temp"))
