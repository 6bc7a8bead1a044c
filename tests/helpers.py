"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["application", "bureau", "bureau_balance", "previous_application", "installments_payments",
          "pos_cash_balance", "credit_card_balance", "score_snapshots", "appraisal_requests",
          "policy_documents"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return {k: _norm(x) for k, x in v}
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df[columns].itertuples(index=False, name=None)]


def same(a, b, tol: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], tol) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_df: pd.DataFrame, oracle: pd.DataFrame, keys: list[str],
                        tol: float = 1e-7) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(oracle.columns), (cols, list(oracle.columns))
    assert len(spark_df) == len(oracle), (len(spark_df), len(oracle))
    s = spark_df.sort_values(keys, na_position="first").reset_index(drop=True)
    o = oracle[cols].sort_values(keys, na_position="first").reset_index(drop=True)
    for i, (ra, rb) in enumerate(zip(rows_of(s, cols), rows_of(o, cols))):
        for c, x, y in zip(cols, ra, rb):
            assert same(x, y, tol), f"row {i} column {c}: {x!r} != {y!r} ({ra})"
