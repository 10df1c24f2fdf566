"""Row-set comparison between a Spark result and rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int = 6):
    out = [tuple(norm(x, places) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None, places: int = 6):
    cols = columns or spark_df.columns
    got = normalized([tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()], places)
    want = normalized(duck_rows, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duckdb {w}"
