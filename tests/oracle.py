"""Compare a Spark DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and str(a)[:10] == str(b)[:10]:
        return str(a) == str(b) or a == b
    return a == b


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-9, keys=None):
    """Both sides hold the same rows (as a multiset), floats within ``rel``."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    assert list(want.columns) == list(columns), (list(want.columns), columns)
    if keys:
        g = {tuple(_norm(v) for v in r[: len(keys)]): r for r in _rows(got, list(keys) + [c for c in columns if c not in keys])}
        w = {tuple(_norm(v) for v in r[: len(keys)]): r for r in _rows(want, list(keys) + [c for c in columns if c not in keys])}
        assert set(g) == set(w), (sorted(set(g) - set(w))[:5], sorted(set(w) - set(g))[:5])
        bad = [(k, g[k], w[k]) for k in g if not all(_close(x, y, rel) for x, y in zip(g[k], w[k]))]
        assert not bad, bad[:5]
        return
    g, w = _rows(got, columns), _rows(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, bad[:5]
