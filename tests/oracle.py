"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, root: str, sql: str, check_columns: bool = True):
    cols, drows = duck(root, sql)
    scols = df.columns
    if check_columns:
        assert scols == cols, f"columns differ: spark={scols} duck={cols}"
    srows = Counter(rows_of(df))
    drows = Counter(tuple(norm(x) for x in r) for r in drows)
    if srows != drows:
        only_s = list((srows - drows).items())[:5]
        only_d = list((drows - srows).items())[:5]
        raise AssertionError(f"results differ (spark {sum(srows.values())} rows, duck {sum(drows.values())} rows)\n"
                             f"only in spark: {only_s}\nonly in duck: {only_d}")
