"""Comparison of result rows as multisets, floats within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, other_rows):
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in other_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert _same(a, b), f"{a} != {b}"


def duck_rows(con, sql: str, columns: list[str]):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in cur.fetchall()]
