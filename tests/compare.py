"""Comparing a job's result with its reference SQL on an embedded SQL engine."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from sitepulse.sources.schemas import FEEDS, LOGS


def duck(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*FEEDS, *LOGS]:
        path = os.path.join(feeds_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("d", v.date() if v.time() == dt.time() else v)
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", v)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x[0], repr(x[1])) for x in r))


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    got_cols = spark_df.columns
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    exp = res.fetchall()
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in exp]
    else:
        g, e = normalise(got), normalise(exp)
    for a, b in zip(g, e):
        assert _close(a, b), f"row differs:\n spark  {a}\n oracle {b}"


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if x[0] == "n" and y[0] == "n" and x[1] is not None and y[1] is not None:
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
