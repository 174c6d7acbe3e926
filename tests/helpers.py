"""Comparison of a Spark result with a DuckDB statement over the same tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "card_txn",
    "run_predictions",
    "score_requests",
    "served_versions",
    "model_catalog",
    "model_runs",
    "model_versions",
    "fitted_trees",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, folder: str, sql: str, cols=None, tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duck(folder, sql)
    cols = cols or list(got.columns)
    assert list(want.columns)[: len(cols)] == cols or set(cols) <= set(want.columns), (
        list(want.columns),
        cols,
    )
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
