"""What each sink writes, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions.text import format_temp
from tempest.operators.aggregates import last_by_arrival

# Column size limit of the database table's id column.
DB_ID_MAX_CHARS = 20


def csv_lines(readings: DataFrame) -> DataFrame:
    """'id,temp' text per reading, temp as the shortest round-trip decimal."""
    return readings.select("msg_id", F.concat_ws(",", "id", format_temp(F.col("temp"))).alias("value"))


def index_documents(readings: DataFrame) -> DataFrame:
    """One JSON document per reading with a stable id (the msg_id)."""
    body = F.to_json(F.struct(F.col("id"), F.col("temp")))
    return readings.select(F.col("msg_id").cast("string").alias("doc_id"), "id", "temp", body.alias("body"))


def latest_documents(readings: DataFrame) -> DataFrame:
    """Per sensor, its last-arriving reading as a document of strings keyed by id."""
    last = last_by_arrival(readings, ["ts", "temp"])
    return last.select(F.col("id").alias("doc_id"), "id", F.col("ts").cast("string").alias("ts"),
                       format_temp(F.col("temp")).alias("temp"))


def id_ts_documents(max_by_id_ts: DataFrame) -> DataFrame:
    """Documents keyed by id and second holding the highest temperature."""
    doc_id = F.concat_ws("_", F.col("id"), F.col("ts").cast("string"))
    return max_by_id_ts.select(doc_id.alias("doc_id"), "id", "ts", F.col("max_temp").alias("temp"))


def db_rows(readings: DataFrame, max_id_chars: int = DB_ID_MAX_CHARS) -> tuple[DataFrame, DataFrame]:
    """Rows the not-null, 20-character table accepts, and the refused ones."""
    ok = F.col("id").isNotNull() & F.col("temp").isNotNull() & (F.length("id") <= F.lit(max_id_chars))
    rows = readings.select("msg_id", "id", "temp")
    return rows.filter(ok), rows.filter(~ok)


def latest_temp_rows(readings: DataFrame) -> DataFrame:
    """Per sensor, the text temperature of its last-arriving reading."""
    last = last_by_arrival(readings, ["temp"])
    return last.select("id", format_temp(F.col("temp")).alias("temp"))


def merge_by_key(current: DataFrame, updates: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``: updates win, other rows stay.

    A full outer join on the key; both sides are keyed tables (one row per
    key), so the result has one row per key in their union.
    """
    u = updates.select(key, *[F.col(c).alias(f"__u_{c}") for c in value_cols]).withColumn("__hit", F.lit(True))
    joined = current.join(u, key, "full_outer")
    hit = F.col("__hit").isNotNull()
    return joined.select(key, *[F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols])


def encode_rows(df: DataFrame, cols: list[str], fmt: str = "json") -> DataFrame:
    """Encode the listed columns of each row as one ``value``: json, csv or a string map."""
    row = F.struct(*[F.col(c) for c in cols])
    if fmt == "json":
        value = F.to_json(row)
    elif fmt == "csv":
        value = F.to_csv(row)
    elif fmt == "map":
        value = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df.select(*[c for c in df.columns if c not in cols], value.alias("value"))
