"""Comparison of Spark results with SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from offerlens.sql_statements import statements


def sql_text(name: str) -> str:
    return statements()[name]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(p)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def canon(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str, digits: int = 9):
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = canon(df.collect(), digits)
    exp = canon(expected, digits)
    if got != exp:
        gs, es = set(got), set(exp)
        missing = [r for r in exp if r not in gs][:5]
        extra = [r for r in got if r not in es][:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} sql={len(exp)}\nmissing={missing}\nextra={extra}")
