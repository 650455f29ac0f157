"""Per-group counting and ranking: mixes (count and share per value) and
top-k lists.  Counting is a grouped aggregate with a map-side partial step;
ranking is a window over the already-counted rows, with a per-partition
limit before the shuffle when only the top k are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mix(df: DataFrame, group: str, value: str, with_pct: bool = True) -> DataFrame:
    """(group, value, count[, pct], rank): rank by count descending, then value."""
    counts = df.groupBy(group, value).agg(F.count("*").alias("count"))
    w_rank = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col(value).asc_nulls_last())
    out = counts.withColumn("rank", F.row_number().over(w_rank).cast("int"))
    if with_pct:
        total = F.sum("count").over(Window.partitionBy(group))
        out = out.withColumn("pct", F.col("count") / total * 100.0)
        return out.select(group, value, "count", "pct", "rank")
    return out.select(group, value, "count", "rank")


def top_k(df: DataFrame, group: str, value: str, k: int, keep: Column | None = None) -> DataFrame:
    """(group, rank, value, count) for the ``k`` most frequent values per
    group, ties broken by value ascending; ``keep`` filters rows first."""
    src = df if keep is None else df.where(keep)
    counts = src.groupBy(group, value).agg(F.count("*").alias("count"))
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col(value).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", value, "count")


def not_in_ci(col: Column, words: list[str]) -> Column:
    """Null-safe "not one of these words, in any case"."""
    return col.isNotNull() & ~F.upper(col).isin([w.upper() for w in words])
