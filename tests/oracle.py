"""Compare a Spark result with a DuckDB statement over the same delivered tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["homes", "basket_lines", "products", "employees", "digit_images", "eruptions"]


def duck(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, base_dir: str, rel: float = 1e-7, abs_tol: float = 1e-9, key=None):
    names, expected = duck(sql, base_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    if key is None:
        got.sort(key=_key)
        expected.sort(key=_key)
    else:
        idx = [names.index(k) for k in key]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        expected.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), (g, e)
