"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "feed_frames", "tick_backfill", "store_rows", "lookup_requests", "products", "feature_specs", "events",
)


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None if v is None else "nan"
    if isinstance(v, pd.Timestamp):
        ts = v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
        return int(ts.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return _norm(pd.Timestamp(v))
    if isinstance(v, float):
        return float("%.6g" % v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert sorted(names) == sorted(columns), f"columns {sorted(columns)}, expected {sorted(names)}"
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns)


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    g, w = set(got), set(want)
    extra = sorted(g - w, key=repr)[:limit]
    missing = sorted(w - g, key=repr)[:limit]
    return f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
