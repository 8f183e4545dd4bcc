"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    def k(x):
        if isinstance(x, float):
            return (False, "float", f"{x:.3f}")
        return (x is None, str(type(x)), str(x))
    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9):
    """Same columns and the same multiset of rows; floats equal within 1e-9 relative or 1e-6 absolute."""
    got_rows = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    got = sorted(got_rows, key=_key)
    want = sorted(want_rows, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]
