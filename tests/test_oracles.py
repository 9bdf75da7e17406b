"""Each job against its DuckDB statement over the same tables."""

import pytest

from tempest.plans import oracles, sensor_jobs, sink_jobs, stream_jobs, word_jobs
from tests.compare import data_dir, diff, duckdb_over

JOBS = {
    "sensor_ingest": stream_jobs.sensor_ingest,
    "sensor_quarantine": sensor_jobs.sensor_quarantine,
    "json_topic_readings": sensor_jobs.json_topic_readings,
    "file_csv_readings": sensor_jobs.file_csv_readings,
    "sensor_channel_profile": sensor_jobs.sensor_channel_profile,
    "sensor_health_summary": sensor_jobs.sensor_health_summary,
    "watermark_trace": sensor_jobs.watermark_trace,
    "ascending_violations": sensor_jobs.ascending_violations,
    "union_socket_file": sensor_jobs.union_socket_file,
    "connect_high_low": sensor_jobs.connect_high_low,
    "jump_alert": sensor_jobs.jump_alert,
    "trend_route": sensor_jobs.trend_route,
    "count_changelog": sensor_jobs.count_changelog,
    "min_max_changelog": sensor_jobs.min_max_changelog,
    "tumble_late_corrections": sensor_jobs.tumble_late_corrections,
    "late_rows_side": sensor_jobs.late_rows_side,
    "sliding_count_late": sensor_jobs.sliding_count_late,
    "sliding_count_late_rows": sensor_jobs.sliding_count_late_rows,
    "sliding_max_temp": sensor_jobs.sliding_max_temp,
    "lateness_profile": sensor_jobs.lateness_profile,
    "rolling_max_temp": sensor_jobs.rolling_max_temp,
    "rolling_max_by_temp": sensor_jobs.rolling_max_by_temp,
    "rolling_reduce_temp": sensor_jobs.rolling_reduce_temp,
    "sensor_counts": sensor_jobs.sensor_counts,
    "sensor_counts_sql": sensor_jobs.sensor_counts_sql,
    "sensor_min_max": sensor_jobs.sensor_min_max,
    "max_temp_by_id_ts": sensor_jobs.max_temp_by_id_ts,
    "over_arrival_counts": sensor_jobs.over_arrival_counts,
    "over_event_time_counts": sensor_jobs.over_event_time_counts,
    "top2_temps": sensor_jobs.top2_temps,
    "avg_temp_by_sensor": sensor_jobs.avg_temp_by_sensor,
    "route_split": sensor_jobs.route_split,
    "route_side_output": sensor_jobs.route_side_output,
    "filter_threshold": sensor_jobs.filter_threshold,
    "filter_key": sensor_jobs.filter_key,
    "readings_csv_sink": sink_jobs.readings_csv_sink,
    "readings_topic_sink": sink_jobs.readings_topic_sink,
    "latest_temp_hash": sink_jobs.latest_temp_hash,
    "readings_index_upsert": sink_jobs.readings_index_upsert,
    "id_ts_index_upsert": sink_jobs.id_ts_index_upsert,
    "readings_db_append": sink_jobs.readings_db_append,
    "latest_temp_db_upsert": sink_jobs.latest_temp_db_upsert,
    "count_store_upsert": sink_jobs.count_store_upsert,
    "tumble_event_counts": sensor_jobs.tumble_event_counts,
    "slide_event_counts": sensor_jobs.slide_event_counts,
    "session_event": sensor_jobs.session_event,
    "window_field_agg": sensor_jobs.window_field_agg,
    "tumble_proctime_counts": sensor_jobs.tumble_proctime_counts,
    "slide_proctime_counts": sensor_jobs.slide_proctime_counts,
    "slide_gapped_counts": sensor_jobs.slide_gapped_counts,
    "session_proctime_counts": sensor_jobs.session_proctime_counts,
    "count_tumble_temps": sensor_jobs.count_tumble_temps,
    "count_slide_temps": sensor_jobs.count_slide_temps,
    "lateral_split_ids": sensor_jobs.lateral_split_ids,
    "id_length_udf": sensor_jobs.id_length_udf,
    "delayed_followups": sensor_jobs.delayed_followups,
    "word_tokens": word_jobs.word_tokens,
    "word_count_batch": word_jobs.word_count_batch,
    "word_count_without_stopword": word_jobs.word_count_without_stopword,
    "rolling_word_count": word_jobs.rolling_word_count,
    "distinct_words_first_seen": word_jobs.distinct_words_first_seen,
    "word_count_to_index": stream_jobs.word_count_to_index,
    "word_count_to_db": stream_jobs.word_count_to_db,
    "word_tumble_proctime": word_jobs.word_tumble_proctime,
    "word_slide_proctime": word_jobs.word_slide_proctime,
    "word_session_proctime": word_jobs.word_session_proctime,
    "word_count_tumble": word_jobs.word_count_tumble,
    "word_count_slide": word_jobs.word_count_slide,
    "word_window_apply": word_jobs.word_window_apply,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = data_dir(request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, scale, name):
    folder, con = scale
    assert diff(JOBS[name](spark, folder), con, oracles.ORACLES[name]) is None
