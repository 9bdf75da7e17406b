"""Readers with explicit schemas; nothing is inferred from the data."""

from tempest.sources.feeds import (
    COUNT_STORE_SCHEMA, LATEST_TEMP_SCHEMA, SENSOR_FEED_SCHEMA, WORD_FEED_SCHEMA,
    read_count_store, read_latest_temp, read_sensor_feed, read_table, read_word_feed,
    stream_table,
)
from tempest.sources.files import READING_SCHEMA, scan_csv, scan_json, scan_text, stream_lines

__all__ = [
    "COUNT_STORE_SCHEMA", "LATEST_TEMP_SCHEMA", "READING_SCHEMA", "SENSOR_FEED_SCHEMA", "WORD_FEED_SCHEMA",
    "read_count_store", "read_latest_temp", "read_sensor_feed", "read_table", "read_word_feed",
    "scan_csv", "scan_json", "scan_text", "stream_lines", "stream_table",
]
