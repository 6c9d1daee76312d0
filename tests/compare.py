"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED_TABLES = ["flow_reports", "investor_reports", "turnover_reports", "futures_pages",
                 "rate_pages", "fundamentals_files", "quote_ticks", "watchlist", "security_master"]


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    exp_n, got_n = normalized(expected), normalized(got)
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != expected {len(exp_n)}"
    diffs = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
