"""Writers that move sink payloads to external systems, idempotently.

Transports that need a client library (key-value stores, search indexes)
take a ``client_factory`` called once per partition, so connections are
opened on executors, reused for the whole partition and closed at the end.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

#: Quotes are doubled and blanks kept, so a field may hold separators, quotes and line breaks.
CSV_OPTIONS = {"header": "false", "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_batch_files(df: DataFrame, folder: str, batch_id: int, fmt: str = "csv") -> str:
    """Write one batch under ``folder/batch=<id>`` with overwrite.

    Replaying a batch id replaces its own files, so the folder never holds
    two copies of a batch (append-only across batches, idempotent within).
    """
    path = os.path.join(folder, f"batch={batch_id}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``value`` (and optional ``key``) rows to a topic, acknowledged by all replicas."""
    (df.selectExpr("CAST(NULL AS STRING) AS key" if "key" not in df.columns else "key", "value")
       .write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("kafka.acks", "all")
       .option("topic", topic)
       .save())


def foreach_partition_bulk(df: DataFrame, client_factory: Callable[[], object],
                           send: Callable[[object, list], None], batch_size: int = 500) -> None:
    """Send rows in bulk requests of ``batch_size`` with one client per partition."""

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            chunk = []
            for row in rows:
                chunk.append(row)
                if len(chunk) >= batch_size:
                    send(client, chunk)
                    chunk = []
            if chunk:
                send(client, chunk)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def write_jdbc_upsert(df: DataFrame, url: str, table: str, properties: dict[str, str],
                      run_statement: Callable[[str], None], merge_sql: str) -> None:
    """Upsert through a staging table: bulk insert, then one MERGE statement.

    The rows go to ``<table>_staging`` with Spark's batched JDBC writer;
    ``run_statement`` then executes ``merge_sql`` - the database's MERGE or
    INSERT ... ON CONFLICT from the staging table into ``table`` - once, with
    the caller's database client. Re-running with the same rows leaves the
    table unchanged, so a replayed batch is harmless.
    """
    staging = f"{table}_staging"
    df.write.mode("overwrite").option("batchsize", "1000").jdbc(url, staging, properties=properties)
    run_statement(merge_sql)


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Insert rows into a database table in batches."""
    df.write.mode("append").option("batchsize", "1000").jdbc(url, table, properties=properties)


def write_hash(df: DataFrame, client_factory: Callable[[], object], hash_name: str,
               field: str = "field", value: str = "value", batch_size: int = 500) -> None:
    """Set ``field -> value`` in a key-value hash, pipelined per partition.

    ``client_factory`` returns a client with ``hset(name, mapping=...)`` (the
    common key-value client interface). Setting is idempotent, so replays
    leave the same hash.
    """

    def send(client, rows) -> None:
        client.hset(hash_name, mapping={r[field]: r[value] for r in rows})

    foreach_partition_bulk(df.select(field, value), client_factory, send, batch_size)
