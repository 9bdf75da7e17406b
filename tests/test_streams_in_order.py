"""Streaming jobs that apply readings in arrival order, whatever the order of the files."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tempest.streaming import monitor, revisions, sensors

BASE = datetime(2024, 5, 6, 6, 0, 0, tzinfo=timezone.utc)
FEED = "msg_id bigint, received_at timestamp, channel string, payload string"


def follow(spark, folder, start, files, **options):
    """Run a job once for each file of made-up (msg_id, seconds, payload) messages; return its output folder."""
    source, out, checkpoint = (str(folder / p) for p in ("source", "out", "checkpoint"))
    for rows in files:
        data = [(m, BASE + timedelta(seconds=s), "topic", p) for m, s, p in rows]
        spark.createDataFrame(data, FEED).coalesce(1).write.mode("append").parquet(source)
        start(spark, source, out, checkpoint, **options).awaitTermination()
    return out


def test_monitor_applies_files_in_arrival_order(spark, tmp_path):
    # The worked example (alerts at 10 and 26 s) in shuffled files, with a redelivery and a message that is far too late.
    files = [[(3, 8, "a,8,21"), (1, 0, "a,0,20")], [(5, 15, "a,15,19"), (2, 4, "a,4,21"), (3, 8, "a,8,21")],
             [(6, 16, "a,16,20"), (4, 12, "a,12,22")], [(7, 500, None)], [(8, 1, "a,1,99"), (9, 501, None)]]
    out = follow(spark, tmp_path, monitor.start_monitor, files, delay_s=20)
    alerts = monitor.read_alerts(spark, out).select(F.unix_timestamp("alert_at") - int(BASE.timestamp()), "rise_msg_id")
    assert sorted(map(tuple, alerts.collect())) == [(10, 1), (26, 6)]
    store = spark.createDataFrame([("a", 100), ("b", 7)], "id string, ct bigint")
    assert sorted(map(tuple, monitor.count_store_after(spark, out, store).collect())) == [("a", 6), ("b", 7)]
    assert [r.msg_id for r in spark.read.parquet(out + "/late").collect()] == [8]


def test_monitor_keeps_deadlines_wherever_the_feed_is_cut(spark, tmp_path):
    files = [[(1, 0, "a,0,20")], [(2, 4, "a,4,21")], [(3, 8, "a,8,21"), (4, 12, "a,12,22")], [(5, 15, "a,15,19")],
             [(6, 16, "a,16,20")], [(7, 500, None)]]
    out = follow(spark, tmp_path, monitor.start_monitor, files, delay_s=0)
    alerts = monitor.read_alerts(spark, out).select(F.unix_timestamp("alert_at") - int(BASE.timestamp()), "rise_msg_id")
    assert sorted(map(tuple, alerts.collect())) == [(10, 1), (26, 6)]


def test_watch_keeps_state_across_stops(spark, tmp_path):
    files = [[(2, 5, "a,5,31"), (1, 0, "a,0,20")], [(3, 6, "a,6,31"), (2, 5, "a,5,31"), (4, 6, "A,6,-1")], [(5, 9, "a,9,12.5")], [(6, 99, "x")]]
    out = follow(spark, tmp_path, sensors.start_watch, files, delay_s=1)
    assert sorted(map(tuple, sensors.read_watched(spark, out).collect())) == [
        (1, "a", 0, 20.0, None, 20.0, False, "main"), (2, "a", 5, 31.0, 20.0, 31.0, True, "main"),
        (3, "a", 6, 31.0, 31.0, 31.0, False, "side"), (4, "A", 6, -1.0, None, -1.0, False, "side"),
        (5, "a", 9, 12.5, 31.0, 31.0, True, "side")]
    assert sorted(r.msg_id for r in spark.read.parquet(out + "/jumps").collect()) == [2, 5]


def test_stores_stay_in_step(spark, tmp_path):
    out = str(tmp_path / "out")
    sensors.fill_stores(out, spark.createDataFrame([("a", 50), ("old", 3)], "id string, ct bigint"),
                        spark.createDataFrame([("a", "1.0"), ("dirty", "")], "field string, value string"))
    files = [[(1, 0, "a,0,20"), (2, 1, "b,1,7.5")], [(3, 2, "a,2,21"), (3, 2, "a,2,21")], [(4, 99, None)]]
    follow(spark, tmp_path, sensors.start_store_sync, files, delay_s=1)
    assert sorted(map(tuple, sensors.read_stores(spark, out).collect())) == [
        ("a", 2, "21.0", "2", "21.0"), ("b", 1, "7.5", "1", "7.5"), ("dirty", None, "", None, None), ("old", 3, None, None, None)]


def test_windows_are_revised_wherever_the_feed_is_cut(spark, tmp_path):
    times = [101, 104, 107, 103, 109, 102, 120, 121, 100, 130]
    messages = [(n, n, f"a,{ts},1.0") for n, ts in enumerate(times)]
    files = [messages[:3], messages[3:4], messages[4:8], messages[8:], [(99, 99, "end")]]
    out = follow(spark, tmp_path, revisions.start_window_revisions, files, delay_s=0)
    got = revisions.read_revisions(spark, out).select(F.unix_timestamp("window_start"), "revision", "cnt", "msg_id")
    assert sorted(map(tuple, got.collect())) == [
        (100, 0, 2, None), (100, 1, 3, 3), (105, 0, 2, None), (120, 0, 2, None), (130, 0, 1, None)]
    rejected = spark.read.parquet(out + "/judged").filter("status = 'rejected'")
    assert sorted(r.ts for r in rejected.collect()) == [100, 102]
