"""The streaming ingest keeps every message once, whatever the order of its files."""

from datetime import datetime, timedelta, timezone

from tempest.streaming.ingest import append_new, read_quarantine, read_readings, replay_quarantine, start_ingest

BASE = datetime(2024, 5, 6, 6, 0, 0, tzinfo=timezone.utc)
FEED = "msg_id bigint, received_at timestamp, channel string, payload string"


def test_late_files_and_redeliveries_across_stops(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    # Made-up messages: (msg_id, minutes after the start, payload); each list is a file.
    files = [[(5, 120, "a,5,1.0"), (6, 121, "broken")], [(1, 0, "a,1,2.0"), (5, 120, "a,5,1.0"), (1, 0, "a,1,2.0")],
             [(6, 121, "broken"), (2, 55, "b,2,3.0"), (3, 56, None)]]
    for rows in files:
        data = [(m, BASE + timedelta(minutes=t), "topic", p) for m, t, p in rows]
        spark.createDataFrame(data, FEED).coalesce(1).write.mode("append").parquet(source)
        start_ingest(spark, source, out, checkpoint).awaitTermination()
    assert sorted(r.msg_id for r in read_readings(spark, out).collect()) == [1, 2, 5]
    assert sorted(r.msg_id for r in read_quarantine(spark, out).collect()) == [3, 6]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "high")
    rows = lambda *ids: spark.createDataFrame([(i, BASE, "a", 1, 40.0) for i in ids], "msg_id bigint, received_at timestamp, id string, ts bigint, temp double")
    append_new(rows(1, 2), path, 0)
    for _ in range(2):
        append_new(rows(2, 3), path, 1)
    assert sorted(r.msg_id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_late_readings_reach_their_window(spark, tmp_path):
    from tempest.streaming import windows

    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    # Made-up messages: the second sensor's clock is a day ahead, then the first reports a window again.
    slices = [[(1, 0, "a,1000,1.0"), (2, 1, "b,87400,1.0")], [(3, 2, "a,1001,2.0"), (3, 2, "a,1001,2.0"), (1, 0, "a,1000,1.0")], [(4, 3, "b,200000,0.0")]]
    for part in slices:
        rows = [(m, datetime(2024, 1, 1, 0, 0, s), "file", payload) for m, s, payload in part]
        spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, channel string, payload string").coalesce(1).write.mode("append").parquet(source)
        windows.start_window_counts(spark, source, out, checkpoint).awaitTermination()
    assert [r["msg_id"] for r in windows.read_late(spark, out).collect()] == [3]
    assert sorted((r["id"], r["cnt"]) for r in windows.read_window_counts(spark, out).collect()) == [("a", 2), ("b", 1)]


def test_redelivery_after_a_change_of_time_zone(spark, tmp_path):
    path = str(tmp_path / "high")
    rows = spark.createDataFrame([(1, BASE, "a", 1, 40.0)], "msg_id bigint, received_at timestamp, id string, ts bigint, temp double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    append_new(rows, path, 0)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        append_new(rows, path, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.read.parquet(path).count() == 1


def test_replay_moves_messages_out_of_the_quarantine(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    # Made-up messages; the nested object in the third one has a time of its own.
    payloads = ["a,1.0,20", "b;2024-05-06 06:00:00;20.5", '{"meta": {"ts": "2020-01-01 00:00:00"}, "id": "c", "ts": "2024-05-06 06:00:01", "temp": 3}',
                '{"id": {"x": 1}, "ts": "2024-05-06 06:00:01", "temp": 3}', "d,5,1.0", "e,5.,2"]
    feed = spark.createDataFrame([(i, BASE, "file", p) for i, p in enumerate(payloads)], FEED)
    feed.coalesce(1).write.parquet(source)
    start_ingest(spark, source, out, checkpoint).awaitTermination()
    assert [r.msg_id for r in read_readings(spark, out).collect()] == [4]
    found = replay_quarantine(spark, out).select("msg_id", "id", "ts", "temp", "reason").collect()
    assert sorted(map(tuple, found)) == [(1, "b", 1714975200, 20.5, "too_few_fields"), (2, "c", 1714975201, 3.0, "bad_ts")]
    assert sorted(r.msg_id for r in read_readings(spark, out).collect()) == [1, 2, 4]
    assert sorted(r.msg_id for r in read_quarantine(spark, out).collect()) == [0, 3, 5]
    assert replay_quarantine(spark, out).isEmpty()
    # A redelivery of a recovered message, also after the stream goes on, changes nothing.
    feed.where("msg_id < 3").coalesce(1).write.mode("append").parquet(source)
    start_ingest(spark, source, out, checkpoint).awaitTermination()
    assert read_readings(spark, out).count() == 3 and read_quarantine(spark, out).count() == 3


def test_messages_are_dealt_by_id_before_they_are_parsed(spark, tmp_path):
    from tempest.streaming import ingest, windows

    source, seen = str(tmp_path / "source"), []
    # Made-up messages in one file, which one task would read and parse.
    spark.createDataFrame([(i, BASE, "file", f"a,{i},1.0") for i in range(20)], FEED).coalesce(1).write.parquet(source)
    write = lambda batch, number: seen.append((batch.count(), batch._jdf.queryExecution().analyzed().toString()))
    ingest.follow_messages(spark, source, str(tmp_path / "checkpoint"), write).awaitTermination()
    (count, plan), = seen
    assert count == 20
    declared = windows.event_time_readings(spark, source, copies=True)._jdf.queryExecution().analyzed().toString()
    for text in (plan, declared):
        assert text.index("inline") < text.index("RepartitionByExpression [msg_id")
