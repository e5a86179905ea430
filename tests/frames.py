"""Helpers to compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("match_feed", "xg_pages", "team_aliases", "competitions", "bookmakers", "predictions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 5):+.5f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{int(v):+020d}"))
        else:
            out.append((2, str(v)))
    return out


def same_values(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_values(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str], rel=1e-6) -> list[str]:
    """Differences between the two results as multisets of rows (empty when equal)."""
    missing = [c for c in columns if c not in duck_pdf.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = sorted(rows_of(spark_pdf, columns), key=_sort_key)
    b = sorted(rows_of(duck_pdf, columns), key=_sort_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} reference {len(b)}"]
    problems = []
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(same_values(u, v, rel) for u, v in zip(x, y)):
            problems.append(f"row {i}: spark {x} reference {y}")
            if len(problems) >= 5:
                break
    return problems
