"""Numbering rows within groups, newest first, at any group size.

A capped numbering (keep the first ``limit`` per group) is a window with
``row_number``; Spark plans it with a per-partition group limit before the
shuffle, so even a group holding a third of all rows sends at most ``limit``
rows per map task.

An uncapped numbering of an ordinary group is a window too.  A window
partition is one task, though, so a hot group (more than ``HOT_GROUP_ROWS``
rows) must not go through one.  The group sizes are counted first (a
map-side combined aggregate); the few hot keys, at most rows / HOT_GROUP_ROWS
of them, are broadcast to split the input, and only the hot rows take the
range-partitioned path.  When no group is hot that path is not run at all.

On the range-partitioned path the rows are range partitioned on (group,
order) so a hot group spreads over many partitions,
sorted inside each partition, tagged with their partition and position, and
then shifted by the number of rows the same group has in earlier partitions.
The tagged rows are written to the shared folder first: range bounds come from a sample, and
the offsets must be computed from exactly the partitioning they are applied
to, even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.session import materialize

# A group with more rows than this is spread over many tasks; one task sorts
# a smaller group on its own.
HOT_GROUP_ROWS = 1_000_000
# Above this many hot keys the split is skipped and every row takes the
# range-partitioned path, so the broadcast key list stays small.
MAX_HOT_KEYS = 100_000


def split_hot_groups(df: DataFrame, group_cols: list[str],
                     hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """(cold, hot): the rows of groups with at most ``hot_rows`` rows, and the
    rows of larger groups, or None when there are none.  Null keys form a
    group like any other.  When there are more than ``MAX_HOT_KEYS`` hot
    groups, (an empty frame, df) is returned: everything counts as hot."""
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_rows).select(*[F.col(c).alias(f"_hot_{c}") for c in group_cols])
    n_hot = hot.limit(MAX_HOT_KEYS + 1).count()
    if n_hot == 0:
        return df, None
    if n_hot > MAX_HOT_KEYS:
        return df.limit(0), df
    # Bounded above: at most MAX_HOT_KEYS keys.
    keys = F.broadcast(hot)
    match = reduce(lambda a, b: a & b, [df[c].eqNullSafe(keys[f"_hot_{c}"]) for c in group_cols])
    return df.join(keys, match, "left_anti"), df.join(keys, match, "left_semi")


def number_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                         pos_col: str = "pos", limit: int | None = None,
                         hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add ``pos`` (0-based) per group in ``order``; keep ``pos < limit`` when
    ``limit`` is given.  ``order`` must be a total order within a group."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    if limit is not None:
        return df.withColumn(pos_col, (F.row_number().over(w) - 1).cast("int")).where(F.col(pos_col) < limit)

    cold, hot = split_hot_groups(df, group_cols, hot_rows)
    numbered = cold.withColumn(pos_col, (F.row_number().over(w) - 1).cast("int"))
    if hot is None:
        return numbered
    return numbered.unionByName(number_spread_groups(hot, group_cols, order, pos_col))


def number_spread_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                         pos_col: str = "pos") -> DataFrame:
    """Uncapped numbering with every group spread over many tasks, for
    inputs known to hold hot groups."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols]
    ranged = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
    tagged = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "numbering")
    stats = tagged.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .select(F.col("_part").alias("_s_part"), *[F.col(c).alias(f"_s_{c}") for c in group_cols],
                "_first", "_offset")
    # Null keys form a group too, so the keys are compared null-safely.
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in group_cols],
                   F.col("_part") == F.col("_s_part"))
    out = tagged.join(stats, match).drop("_s_part", *[f"_s_{c}" for c in group_cols])
    out = out.withColumn(pos_col, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int"))
    return out.drop("_part", "_row", "_first", "_offset")
