"""Compare a Spark result with DuckDB running reference SQL over the same Parquet inputs."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd


def duck_rows(sql: str, root: str | Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.8g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, int, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, date):
        time = pd.Timestamp(v)
        return str(time.tz_convert(None) if time.tz else time)
    return _norm(v.item()) if hasattr(v, "item") else v


def _sort_key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0)
                 for x in row)


def bag(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)),
                  key=_sort_key)


def difference(spark_df, sql: str, root: str | Path) -> str | None:
    """None when both sides hold the same columns and bag of rows (doubles to 8 digits)."""
    ours, theirs = spark_df.toPandas(), duck_rows(sql, root)
    if list(ours.columns) != list(theirs.columns):
        return f"columns differ: {list(ours.columns)} vs {list(theirs.columns)}"
    a, b = bag(ours), bag(theirs)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: {x} vs {y}"
    return None
