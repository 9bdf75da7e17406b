"""Jobs that feed external systems: files, topics, indexes, hashes, tables.

Each job writes to its target and returns what it reads back from it. Indexes,
hashes and database tables are keyed tables in the shared checkpoint folder;
``tempest.sinks.writers`` sends the same rows to a live service. ``folder``
names an existing target to write on to, each further input under its own
``batch_id``; running a batch again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.text import format_temp
from tempest.operators import aggregates
from tempest.plans.sensor_jobs import load_readings
from tempest.plans.stream_jobs import feed_glob
from tempest.session import new_work_dir
from tempest.sinks import payloads
from tempest.sinks.tables import read_back, upsert_batch
from tempest.sinks.writers import CSV_OPTIONS, write_batch_files
from tempest.sources.feeds import read_count_store, read_latest_temp
from tempest.streaming.monitor import read_alerts, read_sensor_counts, start_monitor

#: Batch of the rows that a target held before the first write.
STORED = 0
ONE_DAY = 86_400


def _stored(spark: SparkSession, job: str, rows: DataFrame, table: str = "") -> str:
    """A new target, or one with a table of that name, that holds ``rows`` already."""
    target = new_work_dir(spark, job)
    folder = os.path.join(target, table)
    write_batch_files(rows, folder, STORED, fmt="parquet")
    return target


def _upsert_counts(spark: SparkSession, data_dir: str, readings: DataFrame, folder: str | None, batch_id: int) -> DataFrame:
    folder = folder or _stored(spark, "count_store", read_count_store(spark, data_dir).select("id", "ct"))
    return upsert_batch(spark, aggregates.group_count(readings), folder, batch_id, "id")


def readings_csv_sink(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Append 'id,temp' lines to a CSV folder and read the folder back."""
    folder = folder or new_work_dir(spark, "readings_csv")
    write_batch_files(load_readings(spark, data_dir).select("id", format_temp(F.col("temp"))), folder, batch_id)
    return (spark.read.options(**CSV_OPTIONS, multiLine="true").schema("id string, temp double, batch bigint")
            .csv(folder).select("id", "temp"))


def readings_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-less CSV messages for the outgoing topic: msg_id, value."""
    return payloads.csv_lines(load_readings(spark, data_dir))


def latest_temp_hash(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Set each sensor's last-arriving temperature in the hash; return the hash."""
    updates = payloads.latest_temp_rows(load_readings(spark, data_dir)).select(
        F.col("id").alias("field"), F.col("temp").alias("value"))
    folder = folder or _stored(spark, "latest_temp", read_latest_temp(spark, data_dir).select("field", "value"))
    return upsert_batch(spark, updates, folder, batch_id, "field")


def readings_index_append(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Write one document per reading to the index; a redelivered reading keeps its document."""
    documents = payloads.index_documents(load_readings(spark, data_dir))
    return upsert_batch(spark, documents, folder or new_work_dir(spark, "readings_index"), batch_id, "doc_id")


def readings_index_upsert(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Replace each sensor's document by its last-arriving reading; return the index."""
    documents = payloads.latest_documents(load_readings(spark, data_dir))
    return upsert_batch(spark, documents, folder or new_work_dir(spark, "sensor_index"), batch_id, "doc_id")


def id_ts_index_upsert(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Keep the highest temperature of each sensor and second in the index, over all batches."""
    documents = payloads.id_ts_documents(aggregates.max_by_id_ts(load_readings(spark, data_dir)))
    return upsert_batch(spark, documents, folder or new_work_dir(spark, "id_ts_index"), batch_id, "doc_id", newest="temp")


def readings_db_append(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Insert readings into a table; those its constraints refuse go to the table ``refused`` beside it."""
    folder = folder or new_work_dir(spark, "readings_db")
    inserted, refused = payloads.db_rows(load_readings(spark, data_dir))
    write_batch_files(refused, os.path.join(folder, "refused"), batch_id, fmt="parquet")
    write_batch_files(inserted, os.path.join(folder, "inserted"), batch_id, fmt="parquet")
    return read_back(spark, os.path.join(folder, "inserted"), inserted)


def latest_temp_db_upsert(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Insert or overwrite each sensor's last-arriving temperature; return the table."""
    rows = payloads.latest_temp_rows(load_readings(spark, data_dir))
    return upsert_batch(spark, rows, folder or new_work_dir(spark, "sensor_db"), batch_id, "id")


def count_store_upsert(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Upsert this input's per-sensor counts into the count table; return the table."""
    return _upsert_counts(spark, data_dir, load_readings(spark, data_dir), folder, batch_id)


def monitor_counts_alerts(spark: SparkSession, data_dir: str, folder: str | None = None, batch_id: int = 1) -> DataFrame:
    """Append no-drop alerts to the table ``alerts`` and upsert counts into ``count_store``; return the alerts.

    The streaming monitor finds both from each sensor's saved count and
    deadline. The feed is taken to be complete, so no reading is held back.
    """
    work = new_work_dir(spark, "monitor_state")
    state = os.path.join(work, "out")
    start_monitor(spark, feed_glob(data_dir, "sensor_feed"), state, os.path.join(work, "checkpoint"), delay_s=-ONE_DAY,
                  max_files_per_trigger=None).awaitTermination()
    folder = folder or _stored(spark, "monitor", read_count_store(spark, data_dir).select("id", "ct"), "count_store")
    upsert_batch(spark, read_sensor_counts(spark, state), os.path.join(folder, "count_store"), batch_id, "id")
    found = read_alerts(spark, state)
    write_batch_files(found, os.path.join(folder, "alerts"), batch_id, fmt="parquet")
    return read_back(spark, os.path.join(folder, "alerts"), found)
