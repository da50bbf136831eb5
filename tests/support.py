"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.9g}"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return "∅"
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ts.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm(x)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    try:
        if pd.isna(v):
            return "∅"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert a Spark DataFrame equals a DuckDB statement as a multiset (or list) of rows."""
    con = duck(tables_dir)
    names, expected = rows_of_duck(con, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = rows_of_spark(df)
    if not ordered:
        got, expected = sorted(got), sorted(expected)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(got)
