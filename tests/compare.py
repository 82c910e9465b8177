"""Helpers that compare a Spark result with DuckDB running the job's SQL statement."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("search_log", "search_requests", "tuning_grid", "feature_vocab")


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("~",)
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset; return the row count."""
    got = normalized(spark_df.collect())
    want = normalized(duckdb_rows(sql, data_dir))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
    return len(got)
