"""The no-drop alert with event time as its clock."""

from datetime import datetime

from pyspark.sql import functions as F

from tempest.plans import sensor_jobs


def test_late_reading_takes_no_part(spark, tmp_path):
    arrivals = [(0, 20), (4, 21), (12, 22), (11, 19), (9, 5)]
    spark.createDataFrame([(i, datetime(2024, 5, 6, 6, 0, i), "topic", f"kiln,{ts},{temp}") for i, (ts, temp) in enumerate(arrivals)],
                          "msg_id bigint, received_at timestamp, channel string, payload string"
                          ).write.parquet(str(tmp_path / "sensor_feed.parquet"))
    found = sensor_jobs.no_drop_alert_event_time(spark, str(tmp_path)).select(F.unix_timestamp("alert_at"), "rise_msg_id")
    assert sorted(tuple(r) for r in found.collect()) == [(10, 0), (22, 2)]
