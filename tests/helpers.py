"""Comparing Spark results with SQL run by DuckDB over the same parquet tables."""

import glob
import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def duck(folder, sql):
    import duckdb

    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder, sql):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(norm(v) for v in r) for r in rows_of(df))
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()
