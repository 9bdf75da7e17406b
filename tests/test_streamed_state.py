"""Streams that keep timers and sessions over stops equal a plain computation over all readings."""

from datetime import datetime, timedelta, timezone

import pytest

from tempest.streaming import followups, sessions

BASE = datetime(2024, 5, 6, 6, 0, 0, tzinfo=timezone.utc)
FEED = "msg_id bigint, received_at timestamp, channel string, payload string"


def feed_in_parts(spark, folder, start, parts):
    """Run a job after each part of made-up messages (msg_id, seconds after the start, payload); return its output folder."""
    source, out, checkpoint = (str(folder / p) for p in ("source", "out", "checkpoint"))
    for part in parts:
        rows = [(m, BASE + timedelta(seconds=s), "topic", p) for m, s, p in part]
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(source)
        start(spark, source, out, checkpoint).awaitTermination()
    return out


def test_followups_survive_stops(spark, tmp_path):
    parts = [[(1, 0, "a,1,1.0"), (2, 0, "a,1,2.0"), (3, 1.0004, "b,1,1.0")], [(4, 4000, "b,2,1.0"), (1, 0, "a,1,1.0")],
             # One message an hour late, and one that isn't a reading but moves the clock.
             [(5, 300, "a,3,1.0"), (6, 9000, None)], [(7, 20000, None)]]
    rows = followups.read_followups(spark, feed_in_parts(spark, tmp_path, followups.start_followups, parts)).collect()
    after = lambda r: round((r["at"].astimezone(timezone.utc) - BASE).total_seconds(), 3)
    assert sorted((r["msg_id"], r["id"], after(r)) for r in rows if r["kind"] == "record") == [
        (1, "a", 0), (2, "a", 0), (3, "b", 1), (4, "b", 4000), (5, "a", 300)]
    assert sorted((r["id"], after(r)) for r in rows if r["kind"] == "timer") == [("a", 2), ("a", 302), ("b", 3), ("b", 4002)]
    # Pending follow-ups are rows of a table, not one timer each in a state store.
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("cut", [1, 3, 5])
def test_late_readings_join_sessions(spark, tmp_path, cut):
    seconds = [0, 5, 30, 11, 16, 24, 20, 5]
    messages = [(i, i, f"a,{ts},{i}.5") for i, ts in enumerate(seconds)]
    parts = [messages[:cut], messages[cut:] + messages[:1]]
    found = sessions.read_sessions(spark, feed_in_parts(spark, tmp_path, sessions.start_sessions, parts))
    rows = found.selectExpr("unix_seconds(session_start) s", "unix_seconds(session_end) e", "cnt", "min_temp", "max_temp").collect()
    assert sorted(map(tuple, rows)) == [(0, 10, 3, 0.5, 7.5), (11, 29, 4, 3.5, 6.5), (30, 35, 1, 2.5, 2.5)]
