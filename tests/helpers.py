"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("taxi_trips", "taxi_zones", "posts", "reviews")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, np.ndarray, dict)) and not hasattr(v, "asDict"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if hasattr(v, "asDict"):
        return repr({k: _normal(x) for k, x in sorted(v.asDict().items())})
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_normal(x) for x in v])
    if isinstance(v, dict):
        return repr({k: _normal(x) for k, x in sorted(v.items())})
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is not None, str(type(v).__name__), str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Same columns and the same multiset (or sequence) of rows; floats within ``rel``."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            elif hasattr(x, "year") and hasattr(y, "year"):
                sx, sy = str(x), str(y)
                width = min(len(sx), len(sy)) if (len(sx) == 10 or len(sy) == 10) else 26
                assert sx[:width] == sy[:width], (ra, rb)
            else:
                assert x == y or str(x) == str(y), (ra, rb)


def spark_rows(df) -> pd.DataFrame:
    """A Spark DataFrame as pandas, collected row by row (keeps nested values as Rows)."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)
