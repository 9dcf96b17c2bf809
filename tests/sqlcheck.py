"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "customer_feed", "customer_dim_legacy", "product_feed", "product_feed_legacy",
    "order_feed", "order_detail_feed",
)


def duckdb_result(stage: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(stage, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v) is True):
        return None
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b or str(a) == str(b)


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    cols = list(spark_df.columns)
    problems = []
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"row differs: spark={g} sql={e}")
            if len(problems) > 5:
                break
    return problems
