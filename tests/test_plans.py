"""Plan shapes that keep the jobs parallel at scale."""

import contextlib
import io

import pytest

from tempest.plans import sensor_jobs, stream_jobs, word_jobs
from tempest.streaming.word_count import start_word_count
from tests.compare import data_dir


def plan(df) -> str:
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("job", [sensor_jobs.rolling_max_by_temp, sensor_jobs.jump_alert,
                                 sensor_jobs.count_changelog, word_jobs.rolling_word_count])
def test_ordered_scans_split_hot_keys(spark, folder, job):
    text = plan(job(spark, folder))
    # Rows are shuffled by (key, time chunk), never by the key alone, and no
    # window runs over a single partition of the data.
    assert "__chunk" in text and "hashpartitioning" in text
    assert "BatchEvalPython" not in text


def test_top_k_limits_before_shuffle(spark, folder):
    text = plan(sensor_jobs.top2_temps(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_counts_aggregate_before_shuffle(spark, folder):
    for df in (word_jobs.word_count_batch(spark, folder), sensor_jobs.sensor_counts(spark, folder)):
        text = plan(df)
        assert "partial_count" in text


def test_parse_stays_in_the_jvm(spark, folder):
    text = plan(sensor_jobs.sensor_quarantine(spark, folder))
    assert "Python" not in text


def test_readings_deduplicate_without_second_exchange(spark, folder):
    text = plan(sensor_jobs.load_readings(spark, folder))
    assert text.count("Exchange") == 1


def test_shared_readings_are_read_by_column(spark, folder):
    text = plan(sensor_jobs.load_readings(spark, folder, materialize=True).select("id"))
    assert "FileScan parquet" in text and "ReadSchema: struct<id:string>" in text


def test_streamed_lines_are_dealt_before_they_are_split(spark, folder, tmp_path):
    query = start_word_count(spark, stream_jobs.feed_glob(folder, "word_feed"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    assert "hashpartitioning(line_id" in out.getvalue()
