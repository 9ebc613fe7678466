"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

REL_TOL = 1e-9


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dict):
        # DuckDB returns structs as dicts in field order; compare them like Spark rows
        return ("seq", tuple(norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("seq", tuple(norm(x) for x in v))
    return ("v", v)


def _rounded(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "num":
        x = v[1]
        if math.isnan(x):
            return ("num", "nan")
        if math.isfinite(x) and x == int(x) and abs(x) < 1e15:
            return ("num", f"{int(x):020d}")
        return ("num", f"{x:.7g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def _sort_key(v):
    return repr(_rounded(v))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "num" and b[0] == "num":
            x, y = a[1], b[1]
            if math.isnan(x) or math.isnan(y):
                return math.isnan(x) and math.isnan(y)
            return math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, root: str, sql: str) -> None:
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(rows_of(df), key=_sort_key)
    exp = sorted((tuple(norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)
