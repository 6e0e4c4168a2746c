"""Helpers for comparing a Spark job's result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["datasets", "feature_rows", "label_rows", "raw_lines", "models", "fit_traces", "experiments"]


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, tuple) else v) for v in row)


def mismatches(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key: list[str], tol: float = 1e-6) -> list[str]:
    """Differences between two results matched on ``key`` (empty when they agree)."""
    problems = []
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(ref_pdf.columns):
        return [f"columns differ: {cols} vs {list(ref_pdf.columns)}"]
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(ref_pdf)}")
    a = {tuple(r[:len(key)]): r for r in rows_of(spark_pdf, key + [c for c in cols if c not in key])}
    b = {tuple(r[:len(key)]): r for r in rows_of(ref_pdf, key + [c for c in cols if c not in key])}
    for k in sorted(set(a) | set(b), key=_sort_key):
        if k not in a or k not in b:
            problems.append(f"key {k} only in {'spark' if k in a else 'reference'}")
        elif not _close(a[k], b[k], tol):
            problems.append(f"key {k}: {a[k]} vs {b[k]}")
        if len(problems) > 5:
            break
    return problems
