"""Comparing a Spark job's rows with the rows of its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

STAGING = ("stg_orders", "stg_order_loads", "stg_order_updates", "stg_stores", "stg_store_areas", "store_aliases")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in STAGING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return (type(v).__name__, v)


def compare(spark_df, folder: str, sql: str, ordered: bool = False):
    """Return a list of differences (empty when the results agree)."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    problems = []
    if list(spark_df.columns) != list(cols):
        problems.append(f"columns {spark_df.columns} != {cols}")
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    if g != e:
        problems.append(f"rows differ: {len(got)} vs {len(expected)}; "
                        f"only spark {list((g - e).elements())[:3]}; only sql {list((e - g).elements())[:3]}")
    elif ordered and [tuple(map(_norm, r)) for r in got] != [tuple(map(_norm, r)) for r in expected]:
        problems.append("order differs")
    return problems
