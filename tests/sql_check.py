"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd

TABLES = [
    "sales_txn", "sales_legacy", "weather_daily", "weather_payloads", "posts", "lexicon",
    "sentiment_scores", "model_registry", "scenarios",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _value(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date() if ts == ts.normalize() else ts.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, str):
        return list(v.tolist())
    return v


def _norm(s: pd.Series) -> list:
    return [_value(v) for v in s.astype(object)]


def assert_same(spark_df, con, sql: str, keys: list[str], rel: float = 1e-6, ignore: tuple = ()) -> None:
    a = spark_df.toPandas()
    b = con.sql(sql).df()
    assert sorted(a.columns) == sorted(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    a = a.sort_values(keys, na_position="last").reset_index(drop=True)
    b = b[a.columns].sort_values(keys, na_position="last").reset_index(drop=True)
    for c in a.columns:
        if c in ignore:
            continue
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xf, yf = x.astype(float), y.astype(float)
            both_null = xf.isna() & yf.isna()
            bad = ~both_null & ~((xf - yf).abs() <= rel * (1 + yf.abs()))
            assert not bad.any(), (c, a[bad].head(3).to_dict("records"), b[bad].head(3).to_dict("records"))
        else:
            xs = [str(v) if v is not None else None for v in _norm(x)]
            ys = [str(v) if v is not None else None for v in _norm(y)]
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if u != v]
            assert not bad, (c, [(xs[i], ys[i]) for i in bad[:3]])
