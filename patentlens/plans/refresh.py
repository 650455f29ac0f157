"""Stored versions of the hits and per-target tables, refreshed for changed
applications only.

A full version holds the corpus, the hits and the four per-target tables.  A
refresh writes a folder with the new corpus and only those targets whose hits
changed; :func:`read_version` takes every target from the last folder that
wrote it, so the rows of all other targets stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.operators.corpus import corpus, refresh_corpus
from patentlens.operators.search import match_targets
from patentlens.plans.feed import CORPUS_PAYLOAD, Feed, numbered_hits
from patentlens.plans.pipelines import TABLES
from patentlens.session import intermediates_removed, materialize
from patentlens.sources.sinks import TARGET_COLUMN

TARGET = ["kind", "target"]


class StoredFeed(Feed):
    """A feed whose corpus and hits are read from the folder of a version."""

    def __init__(self, feed: Feed, run: str):
        super().__init__(feed.spark, feed.folder)
        self.run = run

    @property
    def corpus(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.run}/corpus")

    def hits_of_kinds(self, kinds: list[str] | None = None) -> DataFrame:
        hits = self.spark.read.parquet(f"{self.run}/hits")
        return hits if kinds is None else hits.where(F.col("kind").isin(kinds))


def _write_tables(stored: StoredFeed) -> None:
    for kind, build in TABLES.items():
        build(stored).write.parquet(f"{stored.run}/{kind}")


def write_full_version(feed: Feed, records: DataFrame, run: str) -> None:
    """Corpus, hits and per-target tables of ``records``."""
    stored = StoredFeed(feed, run)
    corpus(records, feed.raw.search_pages, CORPUS_PAYLOAD).write.parquet(f"{run}/corpus")
    with intermediates_removed(feed.spark):
        # Written once, as counting the hits per target and numbering them both read them.
        found = materialize(match_targets(stored.corpus, feed.targets), "matches")
        numbered_hits(found, feed.targets).write.parquet(f"{run}/hits")
    _write_tables(stored)


def write_refresh(feed: Feed, earlier: list[str], new_records: DataFrame, run: str) -> None:
    """Fold ``new_records`` into the version stored in the folders ``earlier``.

    Writes the new corpus, the changed hits (``changes``), the targets they
    belong to (``touched``), and the hits and tables of those targets.
    """
    spark = feed.spark
    stored = StoredFeed(feed, run)
    old_corpus = spark.read.parquet(f"{earlier[-1]}/corpus")
    refresh_corpus(old_corpus, new_records, feed.raw.search_pages, CORPUS_PAYLOAD).write.parquet(f"{run}/corpus")

    changed_records(old_corpus, stored.corpus).write.parquet(f"{run}/changed")
    changed = spark.read.parquet(f"{run}/changed")
    match_targets(stored.corpus.join(changed, "app_number", "left_semi"), feed.targets) \
        .write.parquet(f"{run}/found")
    found = spark.read.parquet(f"{run}/found")
    old_hits = read_version(spark, earlier, "hits")

    hit_changes(old_hits, found, changed).write.parquet(f"{run}/changes")
    spark.read.parquet(f"{run}/changes").select(*TARGET).distinct().write.parquet(f"{run}/touched")
    touched = spark.read.parquet(f"{run}/touched")

    # A new hit moves the positions of all later ones, so a touched target is
    # numbered as a whole; only its changed applications were searched again.
    kept = old_hits.join(touched, TARGET, "left_semi").join(changed, "app_number", "left_anti")
    numbered_hits(kept.select(*found.columns).unionByName(found), feed.targets).write.parquet(f"{run}/hits")
    _write_tables(stored)


def changed_records(old_corpus: DataFrame, new_corpus: DataFrame) -> DataFrame:
    """(app_number, old_record_id, new_record_id) of applications that are new
    or have another current record."""
    old = old_corpus.select("app_number", F.col("record_id").alias("old_record_id"))
    new = new_corpus.select("app_number", F.col("record_id").alias("new_record_id"))
    return new.join(old, "app_number", "left") \
        .where(~F.col("old_record_id").eqNullSafe(F.col("new_record_id"))) \
        .select("app_number", "old_record_id", "new_record_id")


def hit_changes(old_hits: DataFrame, found: DataFrame, changed: DataFrame) -> DataFrame:
    """Hits of changed applications before or after the refresh: ``added``,
    ``removed``, or ``updated`` when the application is a hit in both."""
    key = [*TARGET, "app_number"]
    before = old_hits.select(*key, F.lit(True).alias("before")).join(changed, "app_number", "left_semi")
    both = before.join(found.select(*key, F.lit(True).alias("after")), key, "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("updated")
    return both.withColumn("change", change).join(changed, "app_number") \
        .select(*key, "change", "old_record_id", "new_record_id")


def read_version(spark: SparkSession, runs: list[str], name: str) -> DataFrame:
    """The table ``name`` (``hits`` or a kind of target) of a full version and
    the refreshes after it, oldest first."""
    table = spark.read.parquet(f"{runs[0]}/{name}")
    for run in runs[1:]:
        touched = spark.read.parquet(f"{run}/touched")
        if name != "hits":
            touched = touched.where(F.col("kind") == name).select(F.col("target").alias(TARGET_COLUMN[name]))
        table = table.join(touched, touched.columns, "left_anti").unionByName(spark.read.parquet(f"{run}/{name}"))
    return table
