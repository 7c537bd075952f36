"""Comparison helpers: Spark results against DuckDB reference SQL."""

import glob
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bytes):
        return v.hex()
    return v


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4) + 0.0
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return v


def normalized_rows(rows):
    rows = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: repr(_key(r)))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql):
    got = normalized_rows([tuple(r) for r in spark_df.collect()])
    cur = con.execute(sql)
    want = normalized_rows(cur.fetchall())
    assert [d[0] for d in cur.description] == spark_df.columns
    assert len(got) == len(want)
    diffs = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not diffs, diffs[:3]
