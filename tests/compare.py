"""Compare Spark results with reference rows as multisets (NaN equals NaN, floats close)."""

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}") if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(spark_df, columns=None):
    cols = columns or spark_df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def assert_same(spark_df, con, sql, columns=None):
    cols = columns or spark_df.columns
    got = Counter(rows_of(spark_df, cols))
    want = Counter(duck_rows(con, sql, cols))
    assert got == want, (
        f"{sum((got - want).values())} unexpected rows, e.g. {list((got - want))[:3]}; "
        f"{sum((want - got).values())} missing rows, e.g. {list((want - got))[:3]}"
    )
