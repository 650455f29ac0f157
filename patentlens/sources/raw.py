"""The raw feed: received records, the pages that carried them, watch lists
and the technology vocabulary, all as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("app_records", "search_pages", "watch_targets", "tech_terms")


@dataclass
class RawTables:
    app_records: DataFrame
    search_pages: DataFrame
    watch_targets: DataFrame
    tech_terms: DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    Parsing JSON text is CPU-bound; a small feed stored as one Parquet file
    reads as one partition and would run on one core.  A large feed already
    has many more splits than cores, so this adds no shuffle at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in ("app_records", "saved_files") else df


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """Lazily open the four feed tables under ``folder``."""
    return RawTables(*(read_table(spark, folder, n) for n in TABLE_NAMES))
