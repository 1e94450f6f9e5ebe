"""Helpers for tests: comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ("arrivals", "codebook_lines", "demographics", "airports", "temperature_readings")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, f"{float(v):.6g}")
        return (1, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    """Differences between a Spark result and a reference result, as messages (empty when equal).

    Rows are compared as multisets; floats within ``tol``; column names must match.
    """
    problems = []
    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    cols = list(left.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return [f"columns differ: {cols} vs {list(duck_df.columns)}"]
    a = sorted(_rows(left, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
