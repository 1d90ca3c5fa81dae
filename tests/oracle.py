"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "outbreak_reports",
    "census_districts",
    "district_aliases",
    "allowed_districts",
    "surge_scores",
    "climate_readings",
)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return str(a) == str(b) if type(a) is not type(b) else a == b


def assert_same(spark_df, sql: str, data_dir: str, key=None, ordered=False, tol=1e-9):
    """Rows of the Spark DataFrame equal rows of the DuckDB statement, column by column."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        k = [cols.index(c) for c in (key or cols)]

        def sort_key(r):
            return tuple((r[i] is None, str(r[i])) for i in k)

        g, w = sorted(g, key=sort_key), sorted(w, key=sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
