"""Row-set comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import duckdb

TABLES = ("review_feed", "product_feed", "feed_lines", "text_lines", "word_tallies")

os.environ["TZ"] = "UTC"
time.tzset()


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(tables_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, limit: int = 5) -> str | None:
    """None when equal as multisets (floats compared with a tolerance)."""
    g, w = norm_rows(got), norm_rows(want)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}; first got {g[:limit]} want {w[:limit]}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
