"""Compare a Spark result with a DuckDB statement over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("comments", "submissions", "comment_labels", "comment_dump", "state_shapes")


def duckdb_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = normalized(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    if [n.lower() for n in names] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} vs sql {names}"
    want = normalized(rel.fetchall())
    if got == want:
        return True, f"{len(got)} rows equal"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; only in sql {missing}; only in spark {extra}"
