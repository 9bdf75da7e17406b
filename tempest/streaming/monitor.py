"""Streaming monitor: per-sensor reading counts and no-drop alerts with durable state.

Readings are applied in arrival order with the rules of
``tempest.operators.alerts.no_drop_alert``. A deadline fires once every
reading before it has been applied, also for a sensor that never reports
again, and also after the monitor was stopped and resumed.

Tables: ``alerts`` (id, alert_at, rise_msg_id, pending), ``sensors`` (the state:
one row per sensor) and ``late`` (readings that came too late to be applied).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.alerts import no_drop_alert
from tempest.sinks.payloads import merge_by_key
from tempest.streaming.in_order import DELAY_SECONDS, Turn, read_newest, read_table, start_in_order

INTERVAL_SECONDS = 10
ALERTS = "id string, alert_at timestamp, rise_msg_id bigint, pending boolean"
SENSORS = "id string, ct bigint, received_at timestamp, msg_id bigint, temp double, alert_at timestamp, rise_msg_id bigint"


def _as_readings(sensors: DataFrame) -> DataFrame:
    """The shortest run of readings that leaves each sensor in its saved state.

    With a deadline pending that is the rise that set it, at the sensor's last
    temperature. Without one it is a fall to that temperature, which clears
    the deadline that a sensor's first reading sets.
    """
    waits = F.col("alert_at").isNotNull()
    rise = F.struct((F.col("alert_at") - F.make_dt_interval(secs=F.lit(INTERVAL_SECONDS))).alias("received_at"),
                    F.col("rise_msg_id").alias("msg_id"), "temp", F.col("ct").alias("n"))
    top = F.struct(F.timestamp_micros(F.unix_micros("received_at") - 1).alias("received_at"), "msg_id",
                   F.lit(float("inf")).alias("temp"), F.lit(0).cast("long").alias("n"))
    fall = F.struct("received_at", "msg_id", "temp", F.col("ct").alias("n"))
    return sensors.select("id", F.inline(F.when(waits, F.array(rise)).otherwise(F.array(top, fall))))


def _apply(turn: Turn) -> None:
    fresh = turn.ready.select("id", "received_at", "msg_id", "temp", F.lit(1).cast("long").alias("n"))
    rows = fresh.unionByName(_as_readings(turn.before("sensors", SENSORS)))
    pending = F.unix_micros("alert_at") > F.lit(turn.until_us)
    alerts = turn.save("alerts", no_drop_alert(rows, INTERVAL_SECONDS).withColumn("pending", pending))
    last = rows.groupBy("id").agg(
        F.sum("n").alias("ct"),
        F.max_by(F.struct("received_at", "msg_id", "temp"), F.struct("received_at", "msg_id")).alias("last"))
    turn.save("sensors", last.select("id", "ct", "last.*").join(alerts.filter("pending").drop("pending"), "id", "left"))


def start_monitor(spark: SparkSession, source: str, out_dir: str, checkpoint: str, delay_s: int = DELAY_SECONDS,
                  max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Run the monitor over feed files arriving in ``source``, up to ``delay_s`` out of order."""
    return start_in_order(spark, source, out_dir, checkpoint, _apply, delay_s, max_files_per_trigger, available_now)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts with a text line naming the sensor and the alert time."""
    message = F.format_string("sensor %s: no temperature drop for 10 s, alert at %s",
                              F.col("id"), F.date_format("alert_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return alerts.select("id", "alert_at", "rise_msg_id", message.alias("message"))


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert table: every alert that has fired, with its message."""
    return alert_messages(read_table(spark, out_dir, "alerts", ALERTS).filter(~F.col("pending")))


def read_sensor_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings of each sensor so far: id, ct."""
    return read_newest(spark, out_dir, "sensors", SENSORS).select("id", "ct")


def count_store_after(spark: SparkSession, out_dir: str, count_store: DataFrame) -> DataFrame:
    """count_store with each sensor's count upserted."""
    return merge_by_key(count_store.select("id", "ct"), read_sensor_counts(spark, out_dir), "id", ["ct"])
