"""Sinks that write: replays change nothing, further input is merged or appended."""

from datetime import datetime

import pytest

from tempest.plans import sink_jobs
from tempest.sinks.tables import upsert_batch


@pytest.fixture
def inputs(spark, tmp_path):
    """Two small inputs; the second has a newer reading of one sensor and ids that need quotes or are too long."""
    feeds = [
        [(1, "kiln,100,20.5"), (2, "cellar,100,7.0"), (3, "kiln,101,21.0")],
        [(4, "kiln,101,19.5"), (5, '{"id":"attic\\n\\"north\\",1","ts":102,"temp":3}'), (6, "a_sensor_with_a_long_name,103,1.5")],
    ]
    folders = []
    for k, feed in enumerate(feeds):
        folder = tmp_path / f"input{k}"
        spark.createDataFrame([(i, datetime(2024, 5, 6, 6, k, i), "topic", text) for i, text in feed],
                              "msg_id bigint, received_at timestamp, channel string, payload string"
                              ).write.parquet(str(folder / "sensor_feed.parquet"))
        spark.createDataFrame([("kiln", 9, None), ("gone", 4, None)], "id string, ct bigint, updated_at timestamp"
                              ).write.parquet(str(folder / "count_store.parquet"))
        folders.append(str(folder))
    return folders


def rows(df):
    return sorted(tuple(r) for r in df.collect())


EXPECTED = {
    "readings_csv_sink": [("a_sensor_with_a_long_name", 1.5), ('attic\n"north",1', 3.0), ("cellar", 7.0), ("kiln", 19.5), ("kiln", 20.5), ("kiln", 21.0)],
    "latest_temp_db_upsert": [("a_sensor_with_a_long_name", "1.5"), ('attic\n"north",1', "3.0"), ("cellar", "7.0"), ("kiln", "19.5")],
    "readings_db_append": [(1, "kiln", 20.5), (2, "cellar", 7.0), (3, "kiln", 21.0), (4, "kiln", 19.5), (5, 'attic\n"north",1', 3.0)],
    "id_ts_index_upsert": [("a_sensor_with_a_long_name_103", "a_sensor_with_a_long_name", 103, 1.5), ('attic\n"north",1_102', 'attic\n"north",1', 102, 3.0),
                           ("cellar_100", "cellar", 100, 7.0), ("kiln_100", "kiln", 100, 20.5), ("kiln_101", "kiln", 101, 21.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_second_input_is_added_and_replay_changes_nothing(spark, inputs, tmp_path, name):
    job, target = getattr(sink_jobs, name), str(tmp_path / "target")
    job(spark, inputs[0], target, 1)
    assert rows(job(spark, inputs[1], target, 2)) == EXPECTED[name]
    assert rows(job(spark, inputs[0], target, 1)) == EXPECTED[name]
    if name == "readings_db_append":
        assert [r.msg_id for r in spark.read.parquet(f"{target}/refused").collect()] == [6]


def test_counts_replace_stored_ones(spark, inputs):
    assert rows(sink_jobs.count_store_upsert(spark, inputs[0])) == [("cellar", 1), ("gone", 4), ("kiln", 2)]


def test_monitor_writes_alerts_and_counts(spark, inputs, tmp_path):
    target = str(tmp_path / "monitor")
    found = rows(sink_jobs.monitor_counts_alerts(spark, inputs[0], target))
    assert rows(spark.read.parquet(f"{target}/alerts").drop("batch")) == found
    assert rows(spark.read.parquet(f"{target}/count_store").drop("batch")) == [("cellar", 1), ("kiln", 2)]


def test_upsert_keeps_column_order_and_null_values(spark, tmp_path):
    table = str(tmp_path / "table")
    upsert_batch(spark, spark.createDataFrame([(1, "a"), (2, "b")], "v int, k string"), table, 1, "k")
    left = upsert_batch(spark, spark.createDataFrame([(None, "a")], "v int, k string"), table, 2, "k")
    assert left.columns == ["v", "k"] and {r.k: r.v for r in left.collect()} == {"a": None, "b": 2}
