"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["train_lines", "test_lines", "model_counts", "model_stats", "topic_codes",
          "doc_stream", "train_arrivals", "documents", "labels"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def difference(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows, floats to a tight tolerance."""
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return f"columns {cols} != {list(want.columns)}"
    a, b = sorted(rows(got, cols), key=_key), sorted(rows(want, cols), key=_key)
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if (u is None) != (v is None) or (u is not None and not math.isclose(
                        u, v, rel_tol=1e-9, abs_tol=1e-6)):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
