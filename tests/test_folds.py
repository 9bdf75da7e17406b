"""Folds that the user supplies, against plain loops over small readings with one busy sensor."""

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tempest.operators import folds
from tempest.operators.folds import Fold, Smoothing, Spread, TopTwo, changelog, fold_groups, running_fold, step_through
from tempest.plans import fold_jobs, sensor_jobs

ORDER = ["received_at", "msg_id"]
SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def rows():
    rng, at = random.Random(8), datetime(2024, 5, 6)
    sensors = ["busy"] * 5 + ["a", "b", "A", None]
    return [(i, at + timedelta(seconds=i * 0.7), rng.choice(sensors), float(rng.randrange(-5, 40))) for i in range(900)]


@pytest.fixture(scope="module")
def readings(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, received_at timestamp, id string, temp double")


def by_sensor(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    return groups


@pytest.mark.parametrize("chunk_seconds", [5, 90, 10_000])
def test_running_fold_equals_a_loop(readings, rows, chunk_seconds):
    want = {}
    for group in by_sensor(rows).values():
        value = None
        for msg_id, _, _, temp in group:
            value = temp if value is None else 0.9 * value + 0.1 * temp
            want[msg_id] = value
    got = dict(running_fold(readings, ["id"], ORDER, Smoothing("temp", 0.1), chunk_seconds=chunk_seconds).select("msg_id", "smoothed").collect())
    assert got.keys() == want.keys() and all(math.isclose(got[i], want[i], rel_tol=1e-9, abs_tol=1e-9) for i in want)


def test_users_own_fold(readings, rows):
    class Longest(Fold):
        """Text that depends on the order of rows."""
        accumulator = result = "trail string"

        def lift(self, frame):
            return pd.DataFrame({"trail": frame["msg_id"].astype(str)})

        def combine(self, earlier, later):
            return pd.DataFrame({"trail": earlier["trail"] + "," + later["trail"]})

    got = dict(running_fold(readings, ["id"], ORDER, Longest(), chunk_seconds=30).select("msg_id", "trail").collect())
    for group in by_sensor(rows).values():
        ids = [str(r[0]) for r in group]
        assert all(got[int(i)] == ",".join(ids[:n + 1]) for n, i in enumerate(ids))


def test_any_function_step_by_step(readings, rows):
    got = dict(step_through(readings, ["id"], ORDER, lambda value, row: abs((value or 0.0) - row.temp), "value double").select("msg_id", "value").collect())
    for group in by_sensor(rows).values():
        value = None
        for msg_id, _, _, temp in group:
            value = abs((value or 0.0) - temp)
            assert got[msg_id] == value


def test_fold_groups_equals_the_definition(spark, readings, rows):
    weighted = readings.withColumn("w", F.col("msg_id") % 7 + 1).repartition(5)
    for r in fold_groups(weighted, ["id"], Spread("temp", "w")).collect():
        group = [(i % 7 + 1, temp) for i, _, sensor, temp in rows if sensor == r["id"]]
        total = sum(w for w, _ in group)
        mean = sum(w * t for w, t in group) / total
        assert r["weight"] == total and math.isclose(r["mean"], mean, rel_tol=1e-9)
        assert math.isclose(r["deviation"], math.sqrt(sum(w * (t - mean) ** 2 for w, t in group) / total), rel_tol=1e-9)
        assert (r["low"], r["high"]) == (min(t for _, t in group), max(t for _, t in group))
    steady = spark.createDataFrame([("s", 0.1, 3)] * 50, "id string, temp double, w long")
    assert fold_groups(steady, ["id"], Spread("temp", "w")).first()["deviation"] == 0
    assert fold_groups(steady.where("w < 0"), ["id"], Spread("temp", "w")).isEmpty()


def test_changelog_example_and_replay(spark):
    at = datetime(2024, 5, 6)
    rows = [(i, at + timedelta(seconds=9 * i), "s", t) for i, t in enumerate([5.0, 7.0, 6.0, 6.0, 3.0])]
    small = spark.createDataFrame(rows, "msg_id long, received_at timestamp, id string, temp double")
    got = sorted(tuple(r) for r in changelog(small, ["id"], ORDER, TopTwo("temp")).select("msg_id", "is_add", "rank", "value").collect())
    assert got == [(0, True, 1, 5.0), (1, False, 1, 5.0), (1, True, 1, 7.0), (1, True, 2, 5.0), (2, False, 2, 5.0), (2, True, 2, 6.0)]


def test_changes_leave_the_top_two(spark):
    held = set()
    for r in sorted(fold_jobs.top2_changelog(spark, SMALL).join(sensor_jobs.load_readings(spark, SMALL).select("msg_id", "received_at"), "msg_id").collect(),
                    key=lambda r: (r["received_at"], r["msg_id"], r["is_add"])):
        (held.add if r["is_add"] else held.remove)((r["id"], r["temp"], r["rank"]))
    assert held == {tuple(r) for r in sensor_jobs.top2_temps(spark, SMALL).collect()}


def test_hourly_temperatures_by_the_second(spark):
    readings = sensor_jobs.load_readings(spark, SMALL).where("id IN ('sensor_1', 'sensor_2', 'sensor_9')")
    last = {}
    for r in readings.orderBy("received_at", "msg_id").collect():
        last.setdefault(r["id"], {})[r["ts"]] = r["temp"]
    seconds = defaultdict(list)
    for sensor, temps in last.items():
        times = sorted(temps)
        for t, following in zip(times, [*times[1:], math.inf]):
            for s in range(t, min(t + 600, following) if following < math.inf else t + 600):
                seconds[sensor, s // 3600].append(temps[t])
    got = {(r["id"], int(r["at"]) // 3600): r for r in fold_jobs.hourly_weighted_temps(spark, SMALL).withColumn("at", F.unix_timestamp("hour_start")).collect()}
    assert {k for k in got if k[0] in last} == set(seconds)
    for key, temps in seconds.items():
        mean = sum(temps) / len(temps)
        assert got[key]["covered_s"] == len(temps) and math.isclose(got[key]["avg_temp"], mean, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[key]["sd_temp"], math.sqrt(sum((t - mean) ** 2 for t in temps) / len(temps)), rel_tol=1e-6, abs_tol=1e-6)


def test_smoothed_job_takes_any_function(spark):
    own = fold_jobs.smoothed_temp(spark, SMALL, lambda value, row: row.temp if value is None else 0.9 * value + 0.1 * row.temp)
    both = own.select("msg_id", F.col("smoothed").alias("stepped")).join(fold_jobs.smoothed_temp(spark, SMALL), "msg_id")
    assert both.count() == own.count() and both.where("abs(smoothed - stepped) > 1e-9").isEmpty()


def test_scan_joins_each_row_about_twice():
    class Counting(folds.TopTwo):
        joined = 0

        def combine(self, earlier, later):
            self.joined += len(earlier)
            return super().combine(earlier, later)

    values = np.random.default_rng(3).normal(size=1000)
    fold, bounds = Counting("v"), np.array([0, 1, 700, 1000])
    top = fold.finish(folds._scan(fold, fold.lift(pd.DataFrame({"v": values})), bounds))["top"]
    expected = [sorted(values[start:i + 1], reverse=True)[:2] for start, end in zip(bounds, bounds[1:]) for i in range(start, end)]
    assert top.tolist() == expected
    assert fold.joined < 2000
