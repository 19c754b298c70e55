"""Run DuckDB reference SQL over a folder of tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """Comparable form: nested rows, dicts and lists to tuples; times to naive UTC; numbers kept."""
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def same(spark_rows, duck: list[tuple]) -> tuple[bool, list, list]:
    a = sorted((norm(r) for r in spark_rows), key=repr)
    b = sorted((norm(r) for r in duck), key=repr)
    if a == b:
        return True, [], []
    only_a = [x for x in a if x not in b][:5]
    only_b = [x for x in b if x not in a][:5]
    return False, only_a, only_b
