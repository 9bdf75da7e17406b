"""Streaming event-time window counts with a corrected result for each accepted late reading.

Readings are applied in arrival order and judged one by one against the
watermark they meet (``tempest.operators.lateness``), wherever the stream is
cut. A window emits revision 0, its on-time readings, when the watermark
passes its end, and a further revision for each late reading it accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.lateness import ACCEPTED, ON_TIME, REJECTED, tag_windows, with_prior_max
from tempest.streaming.in_order import DELAY_SECONDS, Turn, read_newest, read_table, start_in_order

WINDOW_SECONDS, WATERMARK_SECONDS, LATENESS_SECONDS = 5, 2, 2
RESULTS = "id string, start bigint, revision bigint, cnt bigint, msg_id bigint"
WINDOWS = "id string, start bigint, on_time bigint, accepted bigint, closed boolean"


def _revise(turn: Turn) -> None:
    before = turn.before("clock", "newest_ts bigint").first()
    newest = before["newest_ts"] if before else None
    prior = F.greatest("prior_max", F.lit(newest).cast("long"))
    traced = with_prior_max(turn.ready).withColumn("wm", prior - WATERMARK_SECONDS)
    tagged = turn.save("judged", tag_windows(traced, WINDOW_SECONDS, WINDOW_SECONDS, LATENESS_SECONDS).select(
        "msg_id", "received_at", "id", "ts", "temp", "start", "status"), partition_by=("status",))
    clock = turn.save("clock", turn.ready.agg(F.greatest(F.max("ts"), F.lit(newest).cast("long")).alias("newest_ts")))
    watermark = F.lit(clock.first()["newest_ts"]).cast("long") - WATERMARK_SECONDS
    end = F.col("start") + WINDOW_SECONDS

    known = turn.before("windows", WINDOWS)
    number = lambda status: F.when(F.col("status") == status, 1).otherwise(0).cast("long")
    fresh = tagged.filter(F.col("status") != REJECTED).select(
        "id", "start", number(ON_TIME).alias("on_time"), number(ACCEPTED).alias("accepted"), F.lit(False).alias("closed"))
    totals = fresh.unionByName(known).groupBy("id", "start").agg(
        F.sum("on_time").alias("on_time"), F.sum("accepted").alias("accepted"), F.max("closed").alias("was_closed"))
    windows = turn.save("totals", totals.withColumn("closed", F.coalesce(end <= watermark, F.lit(False))))
    turn.save("windows", windows.filter(F.coalesce(watermark < end + LATENESS_SECONDS, F.lit(True))).drop("was_closed"))

    first = windows.filter("closed AND NOT was_closed AND on_time > 0").select(
        "id", "start", F.lit(0).cast("long").alias("revision"), F.col("on_time").alias("cnt"), F.lit(None).cast("long").alias("msg_id"))
    # Only accepted late readings are numbered, each window by itself.
    nth = F.row_number().over(Window.partitionBy("id", "start").orderBy("received_at", "msg_id"))
    late = tagged.filter(F.col("status") == ACCEPTED).withColumn("nth", nth)
    revision = F.col("nth") + F.coalesce("earlier", F.lit(0))
    corrected = (late.join(windows.select("id", "start", "on_time"), ["id", "start"])
                 .join(known.select("id", "start", F.col("accepted").alias("earlier")), ["id", "start"], "left")
                 .select("id", "start", revision.cast("long").alias("revision"), (F.col("on_time") + revision).cast("long").alias("cnt"), "msg_id"))
    turn.save("results", first.unionByName(corrected))


def start_window_revisions(spark: SparkSession, source: str, out_dir: str, checkpoint: str, delay_s: int = DELAY_SECONDS,
                           max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Append each window's results to the table ``results``.

    Every reading is kept in ``judged``, in a folder for each outcome; that of
    ``rejected`` is the late output.
    """
    return start_in_order(spark, source, out_dir, checkpoint, _revise, delay_s, max_files_per_trigger, available_now)


def read_revisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All results so far, and the present count of every window that is still open as its revision 0."""
    still_open = read_newest(spark, out_dir, "windows", WINDOWS).filter("NOT closed AND on_time > 0").select(
        "id", "start", F.lit(0).cast("long").alias("revision"), F.col("on_time").alias("cnt"), F.lit(None).cast("long").alias("msg_id"))
    return read_table(spark, out_dir, "results", RESULTS).unionByName(still_open).select(
        "id", F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + WINDOW_SECONDS).alias("window_end"),
        "revision", "cnt", "msg_id")
