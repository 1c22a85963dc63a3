"""Run DuckDB reference SQL over a data folder and compare results with Spark's."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(a_rows, b_rows, limit: int = 5) -> str:
    a = collections.Counter(tuple(norm(x) for x in r) for r in a_rows)
    b = collections.Counter(tuple(norm(x) for x in r) for r in b_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in duckdb ({sum((b - a).values())}): {only_b}"


def assert_same(df, sql: str, data_dir: str) -> None:
    cols, rows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    problem = diff(rows, drows)
    assert not problem, problem
