"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["match_rows", "leagues", "model_runs", "fold_scores", "boost_rounds",
          "match_predictions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int, float)):
            out.append((1, round(v, 9) if isinstance(v, float) else v))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, tol: float = 1e-9,
                ordered: bool = False):
    """Assert the Spark DataFrame equals the DuckDB result (columns and rows)."""
    left = spark_df.toPandas()
    right = con.execute(sql).fetchdf()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = _rows(left), _rows(right)
    date_idx = [i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "date"]
    if date_idx:
        def cut(r):
            return tuple(v[:10] if i in date_idx and isinstance(v, str) else v for i, v in enumerate(r))
        lrows, rrows = [cut(r) for r in lrows], [cut(r) for r in rrows]
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    if not ordered:
        if key:
            idx = [list(left.columns).index(k) for k in key]
            lrows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
            rrows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        else:
            lrows.sort(key=_sort_key)
            rrows.sort(key=_sort_key)
    for a, b in zip(lrows, rrows):
        assert _close(a, b, tol), (a, b)
