"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}/**/*.parquet', union_by_name=true)"
                    if os.path.isdir(path) else f"create view {name} as select * from '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows, columns):
    return Counter(tuple(_norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(columns)) for r in rows)


def assert_same(spark_df, con, sql):
    columns = spark_df.columns
    got = bag([r.asDict() for r in spark_df.collect()], columns)
    rel = con.sql(sql)
    want = Counter(tuple(_norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in columns]).fetchall())
    assert got == want, (
        f"{sum((got - want).values())} rows only in Spark, {sum((want - got).values())} only in SQL; "
        f"e.g. {list((got - want).items())[:2]} / {list((want - got).items())[:2]}")
