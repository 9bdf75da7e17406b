"""Small hand-built cases for boundaries, ties and the ordered operators."""

from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tempest.functions.text import format_temp, java_split, python_split, split_tokens
from tempest.operators import aggregates, ingest, rolling, windows
from tempest.operators.scan import Running, keyed_scan, time_chunk

BASE = datetime(2024, 5, 6, 6, 0, 0, tzinfo=timezone.utc)
READING_DDL = "msg_id bigint, received_at timestamp, channel string, id string, ts bigint, temp double"


def readings(spark, rows):
    """rows: (msg_id, seconds after BASE of arrival, id, ts, temp)."""
    data = [(m, BASE + timedelta(seconds=s), "topic", i, ts, t) for m, s, i, ts, t in rows]
    return spark.createDataFrame(data, READING_DDL).withColumn("rt", F.timestamp_seconds("ts"))


def test_java_split_rules(spark):
    cases = ["a,,b,,", ",a", "", ",,", None, "x"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x"]]
    assert [python_split(c, ",") for c in cases] == got


def test_only_the_separator_at_the_end_is_dropped(spark):
    df = spark.createDataFrame([("hello world \r", " "), ("a,b,\r", ","), ("a,\n", ",")], "s string, sep string")
    got = [r[0] for r in df.select(split_tokens(F.col("s"), F.col("sep"))).collect()]
    assert got == [["hello", "world", "\r"], ["a", "b", "\r"], ["a", "\n"]]


def test_format_temp_writes_any_size_out(spark):
    cases = {1.5e-19: "0.00000000000000000015", 1e21: "1000000000000000000000.0", -1.25e7: "-12500000.0", 1.2345678901e7: "12345678.901"}
    df = spark.createDataFrame([(t,) for t in cases], "t double")
    assert [r[0] for r in df.select(format_temp(F.col("t"))).collect()] == list(cases.values())


def test_quarantined_messages_are_repaired(spark):
    # Made-up damaged messages: each with the values it should give, or the reason it stays out.
    cases = [("a;2024-05-06 06:00:00;20.5", ("a", 1714975200, 20.5)), ('{"id":"b","ts":"2024-05-06 06:00:01","temp":1}', ("b", 1714975201, 1.0)),
             ("a,2024-05-06 06:00:00,3", ("a", 1714975200, 3.0)), ("a;1", "too_few_fields"), ("a,2024-13-06 06:00:00,3", "bad_ts"), (None, "empty")]
    feed = spark.createDataFrame([(i, BASE, "topic", p) for i, (p, _) in enumerate(cases)],
                                 "msg_id bigint, received_at timestamp, channel string, payload string")
    got = {r.msg_id: r for r in ingest.recover(ingest.quarantine(feed)).collect()}
    assert [got[i].now or (got[i].id, got[i].ts, got[i].temp) for i in range(len(cases))] == [want for _, want in cases]


def test_format_temp(spark):
    df = spark.createDataFrame([(30.0,), (-2.5,), (40.4,), (0.0001,), (1e10,)], "t double")
    assert [r[0] for r in df.select(format_temp(F.col("t"))).collect()] == \
        ["30.0", "-2.5", "40.4", "0.0001", "10000000000.0"]


def test_parse_reasons(spark):
    # Made-up messages covering each reject reason.
    payloads = [
        ("a,1,2.0,extra", None), ("a,x,2", "bad_ts"), ("a,1", "too_few_fields"), ("a,1,NaN", "bad_temp"),
        (' {"id":"s1","ts":"5","temp":"12.10"}\r\n', None), ('{"temp": 3, "id": "s2", "ts": 7}', None),
        ("s;1;2", "too_few_fields"), (None, "empty"), ("  \t", "empty"), ('{"id":"s', "bad_json"),
        ('{"id":" ","ts":1,"temp":2}', "bad_id"), ('{"id":"a","ts":"2024-05-06 06:00:00","temp":1}', "bad_ts"),
        ('{"id":"a","ts":1,"temp":null}', "bad_temp"), ("a,1,--", "bad_temp"), ("a,1,Infinity", "bad_temp"),
        ('{"id":true,"ts":1,"temp":2}', "bad_id"), ("SENSOR_1 , +12 , -3.5 ", None), (",1,2", "bad_id"),
        ("a,1714975200000000000,20.0", "bad_ts"), ("a,1," + "9" * 400, "bad_temp"), ('{"id":"a","ts":1,"temp":2} junk', "bad_json"),
        ('{"id":"a","ts":1,"temp":2},"end"', "bad_json"), ('{"id":"a","ts":1,"temp":1.5e1}', None), ('{"id":"a","ts":1,"temp":"1.5e1"}', None),
        ('{"id":"a","ts":1.0,"temp":2}', None), ('{"id":"a","ts":"1.0","temp":2}', None),
    ]
    feed = spark.createDataFrame(
        [(i, BASE, "topic", p) for i, (p, _) in enumerate(payloads)],
        "msg_id bigint, received_at timestamp, channel string, payload string")
    got = {r.msg_id: r for r in ingest.parse_feed(feed).collect()}
    assert [got[i].reason for i in range(len(payloads))] == [reason for _, reason in payloads]
    assert (got[4].id, got[4].ts, got[4].temp) == ("s1", 5, 12.1)
    assert (got[16].id, got[16].ts, got[16].temp) == ("SENSOR_1", 12, -3.5)


def test_redeliveries_kept_once(spark):
    rows = [(1, BASE, "file", "a,1,2.0")] * 3 + [(2, BASE, "file", "a,1,2.0")]
    feed = spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, channel string, payload string")
    assert sorted(r.msg_id for r in ingest.readings(feed).collect()) == [1, 2]


def test_count_windows(spark):
    r = readings(spark, [(i, i, "s", i, float(i)) for i in range(1, 13)])
    aggs = [F.sum("temp").alias("sum_temp")]
    tumble = windows.count_tumble(r, ["id"], rolling.ARRIVAL, "received_at", 5, aggs, chunk_seconds=3)
    assert sorted(row.sum_temp for row in tumble.collect()) == [15.0, 40.0]
    r8 = readings(spark, [(i, i, "s", i, float(i)) for i in range(1, 9)])
    slide = windows.count_slide(r8, ["id"], rolling.ARRIVAL, "received_at", 5, 2, aggs, chunk_seconds=3)
    assert [(row.n, row.cnt, row.sum_temp) for row in slide.orderBy("n").collect()] == \
        [(2, 2, 3.0), (4, 4, 10.0), (6, 5, 20.0), (8, 5, 30.0)]


def test_top_k_ties_and_negatives(spark):
    r = readings(spark, [(1, 0, "a", 0, 7.0), (2, 1, "a", 1, 7.0), (3, 2, "a", 2, 3.0),
                         (4, 3, "b", 3, -5.0), (5, 4, "b", 4, -2.0)])
    got = sorted((x.id, x.temp, x.rank) for x in aggregates.top_k_per_key(r, 2).collect())
    assert got == [("a", 7.0, 1), ("a", 7.0, 2), ("b", -5.0, 2), ("b", -2.0, 1)]


def test_over_windows_ties(spark):
    r = readings(spark, [(1, 0, "s", 1, 1.0), (2, 1, "s", 2, 1.0), (3, 2, "s", 2, 1.0), (4, 3, "s", 3, 1.0)])
    by_arrival = rolling.over_arrival(r).orderBy("msg_id").collect()
    assert [x.cnt for x in by_arrival] == [1, 2, 3, 4]
    ranged = keyed_scan(r, ["id"], ["rt"], time_chunk("rt", 2), running=[Running("ct", "count", F.lit(1))],
                        range_frame=True)
    assert [x.ct for x in ranged.orderBy("msg_id").collect()] == [1, 3, 3, 4]


def test_sessions_and_gapped_windows(spark):
    r = readings(spark, [(1, 0, "s", 0, 1.0), (2, 5, "s", 5, 2.0), (3, 11, "s", 11, 3.0)])
    sess = windows.sessions(r, ["id"], "rt", 5, {"cnt": ("count", F.lit(1))}, chunk_seconds=4)
    got = sorted((x.session_start.timestamp(), x.session_end.timestamp(), x.cnt) for x in sess.collect())
    assert got == [(0, 10, 2), (11, 16, 1)]
    g = readings(spark, [(i, t, "s", t, 1.0) for i, t in enumerate([0, 1, 2, 5])])
    gapped = windows.window_counts(g, ["id"], "received_at", 2, 5)
    base = BASE.replace(tzinfo=None)
    got = sorted(((x.window_start - base).total_seconds(), (x.window_end - base).total_seconds(), x.cnt)
                 for x in gapped.collect())
    assert got == [(0, 2, 2), (5, 7, 1)]


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_chunked_scan_matches_plain_scan(spark, chunk):
    # A hot key spread over many chunks gives the same running results as a
    # single ordered pass.
    import random
    rnd = random.Random(chunk)
    rows = [(i, i * 0.7, rnd.choice(["hot", "hot", "hot", "cold"]), i, float(rnd.randint(-5, 5))) for i in range(300)]
    r = readings(spark, rows)
    out = keyed_scan(r, ["id"], rolling.ARRIVAL, time_chunk("received_at", chunk), running=[
        Running("n", "count", F.lit(1)), Running("mx", "max", F.col("temp")),
        Running("before", "min", F.col("temp"), exclusive=True)])
    got = out.select("msg_id", "n", "mx", "before").toPandas().set_index("msg_id").sort_index()
    pdf = pd.DataFrame(rows, columns=["msg_id", "s", "id", "ts", "temp"])
    grp = pdf.groupby("id")["temp"]
    pdf["n"] = pdf.groupby("id").cumcount() + 1
    pdf["mx"] = grp.cummax()
    pdf["before"] = grp.transform(lambda s: s.cummin().shift(1))
    want = pdf.set_index("msg_id")[["n", "mx", "before"]]
    assert (got["n"] == want["n"]).all() and (got["mx"] == want["mx"]).all()
    assert got["before"].fillna(99).equals(want["before"].fillna(99))


# Made-up messages, each in its usual form and in another that says the same.
@pytest.mark.parametrize("usual, other", [
    ('{"id":"s_1","ts":"7","temp":"15.50"}', '{ "id":"s_1","ts":"7","temp":"15.50"}'),
    ('{"id":"s_1","ts":7,"temp":-3}', '{ "id":"s_1","ts":7,"temp":-3}'),
    ('{"id":"s_1","ts":999999999999999999,"temp":1.0}', '{ "id":"s_1","ts":999999999999999999,"temp":1.0}'),
    ("s_1,0007,15.50,more", " s_1 , 0007 , 15.50 ,more"),
    ("s_1,999999999999,-0.0", "s_1, 999999999999,-0.0"),
])
def test_usual_messages_take_the_short_way_with_the_same_result(spark, usual, other):
    from tempest.functions.payload import PLAIN_LINE, PLAIN_OBJECT, parse_payload_columns
    messages = spark.createDataFrame([(usual,), (other,)], "payload string")
    short = messages.select((F.col("payload").rlike(PLAIN_OBJECT) | F.col("payload").rlike(PLAIN_LINE)).alias("short"))
    assert [r["short"] for r in short.collect()] == [True, False]
    first, second = (str(tuple(r)) for r in parse_payload_columns(messages).drop("payload").collect())
    assert first == second


def test_minus_zero_in_an_object_keeps_its_meaning(spark):
    from tempest.functions.payload import parse_payload_columns
    rows = [('{"id":"a","ts":1,"temp":-0.0}',), ('{ "id":"a","ts":1,"temp":-0.0}',), ('{"id":"a","ts":1,"temp":"-0.0"}',), ('{"id":"a","ts":01,"temp":2}',)]
    parsed = parse_payload_columns(spark.createDataFrame(rows, "payload string")).collect()
    assert [str(r["temp"]) for r in parsed[:3]] == ["0.0", "0.0", "-0.0"] and parsed[3]["reason"] == "bad_json"
