"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sensor_feed", "word_feed", "count_store", "latest_temp")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, np.datetime64):
        return int(pd.Timestamp(v).value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def normalize(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.execute(sql).fetchdf()
    if list(got_pdf.columns) != list(want_pdf.columns):
        return f"columns {list(got_pdf.columns)} != {list(want_pdf.columns)}"
    got, want = normalize(got_pdf), normalize(want_pdf)
    if same_rows(got, want):
        return None
    gs, ws = set(got), set(want)
    extra, missing = sorted(gs - ws, key=str)[:limit], sorted(ws - gs, key=str)[:limit]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"
