"""Streams with deadlines, boards, sessions and vocabularies equal a plain computation, wherever the feed is cut."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tempest.streaming import board, history, silence, vocabulary, word_count

BASE = datetime(2024, 5, 6, 6, 0, 0, tzinfo=timezone.utc)
FEEDS = {"sensor": "msg_id bigint, received_at timestamp, channel string, payload string",
         "word": "line_id bigint, received_at timestamp, channel string, line string"}


def follow(spark, folder, start, parts, feed="sensor", **options):
    """Run a job after each part of made-up messages (number, seconds after the start, text); return its output folder."""
    source, out, checkpoint = (str(folder / p) for p in ("source", "out", "checkpoint"))
    for part in parts:
        rows = [(m, BASE + timedelta(seconds=s), "file", text) for m, s, text in part]
        spark.createDataFrame(rows, FEEDS[feed]).coalesce(1).write.mode("append").parquet(source)
        start(spark, source, out, checkpoint, delay_s=0, **options).awaitTermination()
    return out


def since_start(column):
    return F.unix_timestamp(column) - int(BASE.timestamp())


def test_silent_sensors_raise_alerts(spark, tmp_path):
    parts = [[(1, 0, "a,1,1.0"), (2, 30, "a,2,1.0")], [(3, 90, "a,3,1.0")], [(4, 100, "a,4,1.0"), (5, 155, "b,1"), (6, 160, "b,5,1.0"), (7, 170, "A,5,1.0")],
             [(8, 171, "a,6,1.0")], [(9, 5000, None)]]
    alerts = silence.read_silence_alerts(spark, follow(spark, tmp_path, silence.start_silence_alerts, parts))
    rows = alerts.select("id", since_start("alert_at"), "last_msg_id", since_start("resumed_at")).collect()
    assert sorted(map(tuple, rows)) == [("a", 90, 2, 90), ("a", 160, 4, 171)]


def plain_boards(messages, places):
    boards, ranks = [], {}
    for t in range(60, max(s for _, s, _ in messages) + 1, 60):
        last = {}
        for _, s, text in messages:
            if s < t:
                last[text.split(",")[0]] = (s, float(text.split(",")[2]))
        best = sorted((-temp, name) for name, (s, temp) in last.items() if s >= t - 600)[:places]
        boards += [(t, i, name, -temp, ranks.get(name)) for i, (temp, name) in enumerate(best, 1)]
        ranks = {name: i for i, (_, name) in enumerate(best, 1)}
    return boards


@pytest.mark.parametrize("cuts", [[7], [1, 20, 21]])
def test_boards_show_the_hottest_current_sensors(spark, tmp_path, cuts):
    rng = random.Random(len(cuts))
    seconds = sorted(rng.choice([60 * rng.randrange(40), rng.randrange(2400)]) for _ in range(40))
    messages = [(i, s, f"{rng.choice('aAbcé')},{s},{rng.randrange(4)}.5") for i, s in enumerate(seconds)]
    parts = [messages[a:b] for a, b in zip([0, *cuts], [*cuts, None])] + [[(99, 90000, "end")]]
    boards = board.read_boards(spark, follow(spark, tmp_path, board.start_board, parts, places=3))
    rows = boards.select(since_start("board_at"), "rank", "id", "temp", "prev_rank").collect()
    assert sorted(map(tuple, rows)) == plain_boards(messages, 3)


def plain_sessions(messages):
    newest, opened, closed, late = None, [], [], []
    for number, _, text in messages:
        name, ts, _ = text.split(",")
        ts = int(ts)
        if newest is not None:
            closed += [s for s in opened if s[2] <= newest - 2]
            opened = [s for s in opened if s[2] > newest - 2]
        touching = [s for s in opened if s[0] == name and s[1] <= ts + 5 and ts <= s[2]]
        span = (name, min([ts] + [s[1] for s in touching]), max([ts + 5] + [s[2] for s in touching]), 1 + sum(s[3] for s in touching))
        if newest is not None and span[2] <= newest - 2:
            late.append(number)
        else:
            opened = [s for s in opened if s not in touching] + [span]
        newest = ts if newest is None else max(newest, ts)
    return sorted(closed + opened), late


def test_words_are_new_once(spark, tmp_path):
    parts = [[(1, 0, "b a a"), (2, 599, "a  b")], [(3, 599.5, "c"), (4, 600, "c A")], [(5, 700, "a d"), (6, 1900, "d")], [(7, 90000, None)]]
    out = follow(spark, tmp_path, vocabulary.start_vocabulary, parts, feed="word")
    growth = vocabulary.read_growth(spark, out).withColumn("window_start", since_start("window_start")).collect()
    assert sorted(map(tuple, growth)) == [(0, 7, 4, 4, 4), (600, 4, 4, 2, 6), (1800, 1, 1, 0, 6)]
    first = vocabulary.read_first_seen(spark, out).select("word", "line_id", "pos").collect()
    assert sorted(map(tuple, first)) == [("", 2, 1), ("A", 4, 1), ("a", 1, 1), ("b", 1, 0), ("c", 3, 0), ("d", 5, 1)]


def plain_history(messages):
    values = {}
    for _, _, text in messages:
        name, ts, temp = text.split(",")
        values[name, int(ts)] = float(temp)
    found = []
    for (name, ts), temp in sorted(values.items()):
        if found and found[-1][0] == name:
            if found[-1][1] == temp:
                continue
            found[-1][3] = ts
        found.append([name, temp, ts, None])
    return sorted(map(tuple, found))


def test_late_readings_correct_the_history(spark, tmp_path):
    # Around midnight (86400), with a value that holds over it until a late reading splits it.
    times = [(10, 20), (20, 20), (30, 21), (15, 22), (86390, 21), (86410, 21), (86500, 23), (86400, 5), (86400, 21), (30, 20), (172900, 23), (-5, 20)]
    messages = [(i, i, f"a,{ts},{temp}.0") for i, (ts, temp) in enumerate(times)] + [(50, 50, "A,15,20.0")]
    parts = [messages[:3], messages[3:7], messages[7:8], messages[8:], [(99, 9999, None)]]
    found = history.read_history(spark, follow(spark, tmp_path, history.start_history, parts))
    rows = found.select("id", "temp", F.unix_timestamp("valid_from"), F.unix_timestamp("valid_to")).collect()
    assert sorted(map(tuple, rows)) == plain_history(messages)


def test_saved_state_holds_the_counts(spark, tmp_path):
    start = lambda *args, delay_s: word_count.start_word_count(*args)
    follow(spark, tmp_path, start, [[(1, 0, "b a a")], [(2, 5, "a c")]], feed="word")
    assert sorted(map(tuple, word_count.saved_counts(spark, str(tmp_path / "checkpoint")).collect())) == [("a", 3), ("b", 1), ("c", 1)]
