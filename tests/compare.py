"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
    if isinstance(v, (np.integer,)):
        v = int(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(0, digits - 1 - mag)) if mag < digits else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, duck_rows, digits: int = 9, columns=None):
    """Same multiset of rows; floats equal to ``digits`` significant digits
    (rows are paired after sorting on values rounded more coarsely)."""
    if columns is not None:
        assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got_full = [tuple(_canon(v, 17) for v in r) for r in spark_rows(spark_df)]
    want_full = [tuple(_canon(v, 17) for v in r) for r in duck_rows]
    assert len(got_full) == len(want_full), f"row count {len(got_full)} != {len(want_full)}"

    def key(row):
        return repr(tuple(_canon(v, max(1, digits - 3)) if isinstance(v, (float, tuple)) else v
                          for v in row))

    rel = 10.0 ** (1 - digits)
    for g, w in zip(sorted(got_full, key=key), sorted(want_full, key=key)):
        assert _close(g, w, rel), f"{g} != {w}"
