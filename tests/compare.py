"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

STORED_TABLES = ["metric_log", "visit_log", "user_event_log", "user_docs", "user_doc_updates", "activity_pings",
                 "line_files", "hash_updates", "store_snapshot"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    rows = df.collect()
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = spark_rows(spark_df)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[:3]}"
