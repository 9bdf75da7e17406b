"""Jobs whose result SQL cannot state, checked against brute-force versions."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tempest.plans import oracles, sensor_jobs, sink_jobs, word_jobs
from tests.compare import data_dir, duckdb_over


@pytest.fixture(scope="module")
def small():
    folder = data_dir("sf0.001")
    return folder, duckdb_over(folder)


def _readings(con):
    return con.execute(oracles._with(oracles.READINGS_CTE,
                                     "SELECT msg_id, rcv_us, channel, id, ts, temp FROM readings "
                                     "ORDER BY rcv_us, msg_id")).fetchall()


def _simulate_no_drop(rows, interval_us=10_000_000):
    """Per-record simulation of the no-drop rules over arrival-ordered readings."""
    state, alerts = {}, []
    for msg_id, t_us, _channel, sensor, _ts, temp in rows:
        last, deadline = state.get(sensor, (None, None))
        if deadline is not None and deadline[0] <= t_us:
            alerts.append((sensor, deadline[0], deadline[1]))
            deadline = None
        if last is None or temp > last:
            deadline = deadline or (t_us + interval_us, msg_id)
        elif temp < last:
            deadline = None
        state[sensor] = (temp, deadline)
    alerts += [(s, d[0], d[1]) for s, (_, d) in state.items() if d is not None]
    return sorted(alerts)


def test_no_drop_alert_equals_simulation(spark, small):
    folder, con = small
    got = sensor_jobs.no_drop_alert(spark, folder).selectExpr("id", "unix_micros(alert_at)", "rise_msg_id").collect()
    assert sorted(tuple(r) for r in got) == _simulate_no_drop(_readings(con))


def test_monitor_alerts_carry_messages(spark, small):
    folder, _ = small
    rows = sink_jobs.monitor_counts_alerts(spark, folder).collect()
    assert rows and all(r.id in r.message for r in rows)


def test_alert_digest_equals_parts(spark, small):
    folder, con = small
    digest = {r.id: r for r in sensor_jobs.sensor_alert_digest(spark, folder).collect()}
    sim = _simulate_no_drop(_readings(con))
    per_sensor = {}
    for sensor, at, _ in sim:
        per_sensor.setdefault(sensor, []).append(at)
    jumps = {r[0]: (r[1], r[2]) for r in con.execute(oracles._with(oracles.READINGS_CTE + """,
        p AS (SELECT *, lag(temp) OVER (PARTITION BY id ORDER BY received_at, msg_id) AS prev FROM readings)""",
        "SELECT id, count(*), max(abs(temp - prev)) FROM p WHERE abs(temp - prev) > 10 GROUP BY id")).fetchall()}
    for sensor, row in digest.items():
        assert row.no_drop_alerts == len(per_sensor.get(sensor, []))
        assert row.jumps == jumps.get(sensor, (0, None))[0]
        if row.max_jump is not None:
            assert row.max_jump == pytest.approx(jumps[sensor][1])


def _within(estimate, exact, tol):
    return abs(estimate - exact) <= tol * exact


def test_approx_active_sensors_error(spark, small):
    folder, con = small
    exact = dict(con.execute(oracles._with(oracles.READINGS_CTE, """
        SELECT epoch_us(time_bucket(INTERVAL 60 SECOND, rt)) AS w, count(DISTINCT id) FROM readings GROUP BY w""")).fetchall())
    got = sensor_jobs.approx_active_sensors(spark, folder).selectExpr("unix_micros(window_start)", "approx_sensors").collect()
    assert len(got) == len(exact)
    close = [_within(est, exact[w], 0.05) for w, est in got]
    assert sum(close) >= 0.95 * len(close)
    assert all(_within(est, exact[w], 0.10) for w, est in got)


def test_approx_distinct_words_error(spark, small):
    folder, con = small
    exact = dict(con.execute(oracles._with(oracles.TOKENS_CTE, """
        SELECT epoch_us(time_bucket(INTERVAL 10 MINUTE, received_at)) AS w, count(DISTINCT word) FROM tokens GROUP BY w""")).fetchall())
    got = word_jobs.approx_distinct_words(spark, folder).selectExpr("unix_micros(window_start)", "approx_words").collect()
    assert len(got) == len(exact)
    assert all(_within(est, exact[w], 0.10) for w, est in got)


def _rank_ok(values, estimate, q):
    values = np.sort(np.asarray(values))
    n = len(values)
    exact_rank = max(int(math.ceil(q * n)) - 1, 0)
    positions = np.flatnonzero(values == estimate)
    allowed = max(1, int(0.01 * n))
    return len(positions) and min(abs(p - exact_rank) for p in positions) <= allowed


def test_temp_quantiles_rank_error(spark, small):
    folder, con = small
    temps = {}
    for sensor, temp in con.execute(oracles._with(oracles.READINGS_CTE, "SELECT id, temp FROM readings")).fetchall():
        temps.setdefault(sensor, []).append(temp)
    for row in sensor_jobs.temp_quantiles_approx(spark, folder).collect():
        assert row.readings == len(temps[row.id])
        assert _rank_ok(temps[row.id], row.p50, 0.5) and _rank_ok(temps[row.id], row.p95, 0.95)


def test_arrival_delay_quantiles_rank_error(spark, small):
    folder, con = small
    delays = {}
    for channel, d in con.execute(oracles._with(oracles.READINGS_CTE,
                                                "SELECT channel, (rcv_us - ts * 1000000) / 1e6 FROM readings")).fetchall():
        delays.setdefault(channel, []).append(d)
    for row in sensor_jobs.arrival_delay_quantiles(spark, folder).collect():
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(delays[row.channel], est, q)


def test_map_with_resource_filters_and_converts(spark, small):
    folder, con = small
    got = sensor_jobs.map_with_resource(spark, folder).collect()
    hot = con.execute(oracles._with(oracles.READINGS_CTE, "SELECT count(*) FROM readings WHERE temp > 30")).fetchone()[0]
    assert len(got) == hot
    assert all(r.temp_f == pytest.approx(r.temp * 9 / 5 + 32) for r in got)


def test_process_function_outputs(spark, small):
    folder, con = small
    rows = sensor_jobs.process_function(spark, folder).groupBy("output").count().collect()
    counts = {r.output: r["count"] for r in rows}
    n, hot = con.execute(oracles._with(oracles.READINGS_CTE,
                                       "SELECT count(*), count(*) FILTER (WHERE temp > 30) FROM readings")).fetchone()
    distinct_timers = con.execute(oracles._with(oracles.READINGS_CTE,
                                                "SELECT count(DISTINCT (id, rcv_us)) FROM readings")).fetchone()[0]
    assert counts["main"] == n and counts["high"] == hot and counts["timer"] == distinct_timers


def test_index_documents_round_trip(spark, small):
    import json
    folder, con = small
    rows = sink_jobs.readings_index_append(spark, folder).collect()
    n = con.execute(oracles._with(oracles.READINGS_CTE, "SELECT count(*) FROM readings")).fetchone()[0]
    assert len(rows) == n == len({r.doc_id for r in rows})
    for r in rows:
        body = json.loads(r.body)
        assert body == {"id": r.id, "temp": r.temp}


def test_batch_files_replay_adds_nothing(spark, tmp_path):
    from tempest.sinks.writers import write_batch_files
    df = spark.range(10).selectExpr("cast(id as string) as value")
    folder = str(tmp_path / "out")
    write_batch_files(df, folder, 0, fmt="text")
    write_batch_files(df, folder, 0, fmt="text")
    write_batch_files(df, folder, 1, fmt="text")
    assert spark.read.text(folder).count() == 20


def test_word_documents_are_written_as_json_and_resume(spark, small, tmp_path):
    import json
    from tempest.plans import stream_jobs
    folder, _ = small
    first = stream_jobs.word_count_to_index(spark, folder, str(tmp_path)).collect()
    bodies = spark.read.parquet(str(tmp_path / "index")).collect()
    assert {(b.doc_id, b.doc_id, json.loads(b.body)["sumCount"]) for b in bodies} == {tuple(r) for r in first}
    assert sorted(stream_jobs.word_count_to_index(spark, folder, str(tmp_path)).collect()) == sorted(first)


def _plain_dictionary(lines):
    """Entries from (line_id, received_at, word) tokens by plain dictionaries."""
    words = {}
    for line_id, at, token in lines:
        for piece in re.split("[ \t\r\n]+", token):
            if piece:
                form = unicodedata.normalize("NFD", unicodedata.normalize("NFD", piece).casefold())
                words.setdefault(form, []).append((piece, line_id, at))
    found = []
    for uses in words.values():
        spellings = Counter(piece for piece, _, _ in uses)
        entry = min(spellings, key=lambda s: (-spellings[s], s))
        found.append((entry, len(uses), len(spellings), len({line for _, line, _ in uses}), min(at for _, _, at in uses)))
    return sorted(found)


def test_dictionary_merges_spellings(spark, tmp_path):
    lines = ["Word WORD word", "stra\u00dfe STRASSE,x", "caf\u00e9 cafe\u0301 cafe", "word\tWord  \r\n", "", None]
    rows = [(i, 100 - i, "file", line) for i, line in enumerate(lines)]
    feed = spark.createDataFrame(rows, "line_id bigint, s bigint, channel string, line string")
    feed.selectExpr("line_id", "timestamp_seconds(s) received_at", "channel", "line").write.parquet(str(tmp_path / "word_feed.parquet"))
    found = word_jobs.word_dictionary(spark, str(tmp_path)).selectExpr("entry", "cnt", "spellings", "lines", "unix_seconds(first_seen)")
    assert sorted(map(tuple, found.collect())) == [
        ("STRASSE,x", 1, 1, 1, 99), ("Word", 5, 3, 2, 97), ("cafe", 1, 1, 1, 98), ("cafe\u0301", 2, 2, 1, 98), ("stra\u00dfe", 1, 1, 1, 99)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dictionary_of_the_word_feed(spark, scale):
    folder = data_dir(scale)
    tokens = duckdb_over(folder).execute(oracles._with(oracles.TOKENS_CTE, "SELECT line_id, epoch_us(received_at), word FROM tokens")).fetchall()
    found = word_jobs.word_dictionary(spark, folder).selectExpr("entry", "cnt", "spellings", "lines", "unix_micros(first_seen)")
    assert sorted(map(tuple, found.collect())) == _plain_dictionary(tokens)
