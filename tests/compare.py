"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "provider_registry",
    "locations",
    "provider_payloads",
    "forecast_feed",
    "observation_feed",
    "summary_export",
    "detailed_export",
    "climate_normals",
)


def duck_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if hasattr(v, "hour"):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.strftime("%Y-%m-%d")
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _frame(rows, columns) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in rows]


def _is_float_col(values) -> bool:
    seen = [v for v in values if v is not None]
    return bool(seen) and all(isinstance(v, float) for v in seen)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality of rows, floats compared with a tolerance."""
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    s_rows = _frame([tuple(r) for r in spark_df.collect()], cols)
    d_rows = _frame(duck_df[cols].itertuples(index=False, name=None), cols)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs SQL {len(d_rows)}"
    if not s_rows:
        return
    floats = [i for i in range(len(cols)) if _is_float_col([r[i] for r in s_rows + d_rows])]

    def key(r):
        return tuple(
            (0, round(v, 6)) if i in floats and v is not None else (1, "") if v is None else (0, str(v))
            for i, v in enumerate(r)
        )

    s_rows.sort(key=key)
    d_rows.sort(key=key)
    for a, b in zip(s_rows, d_rows):
        for i, (x, y) in enumerate(zip(a, b)):
            if i in floats and x is not None and y is not None:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (cols[i], a, b)
            elif i in floats:
                assert x is None and y is None, (cols[i], a, b)
            else:
                if isinstance(x, (int, float)) and isinstance(y, (int, float)):
                    assert float(x) == float(y), (cols[i], a, b)
                else:
                    assert x == y, (cols[i], a, b)
