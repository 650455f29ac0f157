"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    return v


def normalised_rows(rows) -> Counter:
    return Counter(tuple(_norm_value(x) for x in r) for r in rows)


def duckdb_connection(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("app_records", "search_pages", "watch_targets", "tech_terms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalised_rows(spark_rows), normalised_rows(duck_rows)
    only_a, only_b = a - b, b - a
    return (f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}\n"
            f"sql-only {sum(only_b.values())}: {list(only_b)[:limit]}")
