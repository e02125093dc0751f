"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("user_visit_action", "user_info", "product_info", "city_info", "analysis_task", "ad_click_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, (float, np.floating)):
        if math.isnan(value):
            return None
        return round(float(value), 9)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if value is pd.NA:
        return None
    return value


def rows_of(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    out = Counter()
    for r in rows:
        out[tuple(_norm(v) for v in r)] += 1
    return df.columns, out


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = Counter()
    for row in cur.fetchall():
        out[tuple(_norm(v) for v in row)] += 1
    return cols, out


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the two results hold the same rows and columns, else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = sql_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).items())[:limit]
    only_d = list((d_rows - s_rows).items())[:limit]
    return (f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}\n"
            f"  only in spark: {only_s}\n  only in sql: {only_d}")
