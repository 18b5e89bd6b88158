"""Compare a job's result with a DuckDB statement over the same source tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

from starmart.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS | FEED_SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, str):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is not None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def differences(spark_df: pd.DataFrame, duck_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between two results compared as multisets of rows."""
    cols = list(spark_df.columns)
    if list(duck_df.columns) != cols:
        return [f"columns differ: {cols} vs {list(duck_df.columns)}"]
    a, b = _rows(spark_df, cols), _rows(duck_df, cols)
    if a == b:
        return []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}", f"only in job: {only_a}", f"only in sql: {only_b}"]
