"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np

TABLES = [
    "cleaned_comments",
    "comment_facts",
    "scored_spans",
    "span_hits",
    "theme_models",
    "exclusion_lines",
    "knn_exemplars",
    "knn_classes",
    "run_ledger",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    cols, want = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = spark_rows(spark_df)
    if got == want:
        return ""
    missing, extra = want - got, got - want
    lines = [f"rows: spark {sum(got.values())} sql {sum(want.values())}; missing {sum(missing.values())}, extra {sum(extra.values())}"]
    lines += ["- " + repr(k)[:300] for k in list(missing)[:limit]]
    lines += ["+ " + repr(k)[:300] for k in list(extra)[:limit]]
    return "\n".join(lines)
