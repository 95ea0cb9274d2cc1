"""Row-multiset comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("comments", "submissions", "comment_labels")


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns, digits=9):
    return collections.Counter(tuple(_norm_value(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits=9):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duckdb_rows(sql, data_dir, columns, digits=9):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    recs = [dict(zip(names, row)) for row in data]
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"DuckDB result lacks columns {missing}; has {names}")
    return rows_of(recs, columns, digits)


def diff(a: collections.Counter, b: collections.Counter, limit=5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
