"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = [
    "user_behavior",
    "behavior_csv",
    "click_events",
    "text_lines",
    "persons",
    "int_readings",
    "long_readings",
    "color_tags",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
            s = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(getattr(v, "tolist", lambda: v)()))
        else:
            s = s.astype(object).map(lambda v: None if pd.isna(v) else str(int(v)) if float(v).is_integer() else str(v))
        out[c] = s.fillna("\u2400NULL")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark result; timestamps become naive UTC whatever the time zones."""
    from pyspark.sql import functions as F

    ts_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
    collected = df.select(*[F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in df.columns])
    rows = collected.collect()
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
    for c in ts_cols:
        pdf[c] = pd.to_datetime(pdf[c], unit="us")
    return pdf


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset; returns row count."""
    got = spark_rows(spark_df)
    exp = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g, e = _norm(got), _norm(exp)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diff = (g != e).any(axis=1)
    if diff.any():
        i = diff.idxmax()
        raise AssertionError(f"first difference at sorted row {i}:\n{g.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}")
    return len(g)
