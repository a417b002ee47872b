"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "customer_profiles", "order_lines", "support_tickets", "churn_labels", "web_events",
    "campaign_sends", "outcome_events", "api_requests", "prediction_log", "drift_reports",
)


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 6):
    """Rows with full-precision values, in the order of their values rounded to ``digits``."""
    records = df[list(columns)].itertuples(index=False, name=None)
    ordered = sorted(records, key=lambda r: tuple((x is None, str(x)) for x in (_norm(v, digits) for v in r)))
    return [tuple(_norm(v, 15) for v in r) for r in ordered]


def _same(a, b, digits: int) -> bool:
    """Equal, with numbers at most one unit of the last compared digit apart. Rounding both would part exact halves."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, int):
        return a == b or abs(a - b) <= 10.0 ** -digits
    return a == b


def _dates_as_text(df: pd.DataFrame, date_cols) -> pd.DataFrame:
    df = df.copy()
    for c in date_cols:
        df[c] = [None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                 else str(v)[:10] for v in df[c].astype(object)]
    return df


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6):
    cols = spark_df.columns
    date_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    got = rows_of(_dates_as_text(spark_df.toPandas(), date_cols), cols, digits)
    exp = rows_of(_dates_as_text(expected, date_cols), cols, digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _same(g, e, digits), f"\n got {g}\n exp {e}"
