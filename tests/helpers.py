"""Comparison of a Spark result with rows from another engine, ignoring row order."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("pitches", "games", "players", "teams", "export_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return "None"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, float):
        r = round(v, 6)
        return str(int(r)) if r.is_integer() else repr(r)
    if hasattr(v, "__len__") and not isinstance(v, str):
        return repr([_cell(x) for x in v])
    return str(v)


def normalize(df: pd.DataFrame) -> list[tuple]:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(spark_df: pd.DataFrame, other: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(other.columns)
    a, b = normalize(spark_df), normalize(other)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"first differences: {diff[:3]}"
