"""Alerts for sensors that fall silent, from a stream.

Every reading sets its sensor's deadline anew. The deadline is part of the
sensor's last reading, which each micro-batch saves for the next, so it
survives stops. An alert is written when the feed's clock reaches the deadline
and completed when the sensor returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.rolling import ARRIVAL, with_previous
from tempest.streaming.in_order import DELAY_SECONDS, Turn, read_table, start_in_order

TIMEOUT_SECONDS = 60
SENSORS = "id string, received_at timestamp, msg_id bigint"
ALERTS = "id string, alert_at timestamp, last_msg_id bigint, resumed_at timestamp"


def _alert(turn: Turn, timeout_s: int) -> None:
    timeout = F.make_dt_interval(secs=F.lit(timeout_s))
    known = turn.before("sensors", SENSORS)
    readings = turn.ready.select("id", *ARRIVAL).unionByName(known)
    sensors = turn.save("sensors", readings.groupBy("id").agg(F.max(F.struct(*ARRIVAL)).alias("last")).select("id", "last.*"))
    before, now = (table.agg(F.max("received_at")).first()[0] for table in (known, sensors))

    # A sensor's saved reading has no earlier one, so it only serves as the one before.
    following = with_previous(readings, {"before": F.struct(*ARRIVAL)})
    returned = following.where(F.col("received_at") >= F.col("before.received_at") + timeout).select(
        "id", (F.col("before.received_at") + timeout).alias("alert_at"), F.col("before.msg_id").alias("last_msg_id"),
        F.col("received_at").alias("resumed_at"))
    deadline = F.col("received_at") + timeout
    due = (deadline <= F.lit(now).cast("timestamp")) & F.coalesce(deadline > F.lit(before).cast("timestamp"), F.lit(True))
    silent = sensors.where(due).select("id", deadline.alias("alert_at"), F.col("msg_id").alias("last_msg_id"),
                                       F.lit(None).cast("timestamp").alias("resumed_at"))
    turn.save("alerts", returned.unionByName(silent))


def start_silence_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, timeout_s: int = TIMEOUT_SECONDS,
                         delay_s: int = DELAY_SECONDS, max_files_per_trigger: int | None = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Write an alert to ``out_dir``/alerts once a sensor has sent nothing for ``timeout_s`` seconds of arrival time."""
    return start_in_order(spark, source, out_dir, checkpoint, lambda turn: _alert(turn, timeout_s), delay_s,
                          max_files_per_trigger, available_now)


def read_silence_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert; ``resumed_at`` is null while the sensor is silent."""
    return read_table(spark, out_dir, "alerts", ALERTS).groupBy("id", "alert_at").agg(
        F.max("last_msg_id").alias("last_msg_id"), F.max("resumed_at").alias("resumed_at"))
