"""Folding new records into a stored corpus gives the corpus of all records."""

from __future__ import annotations

from pyspark.sql import functions as F

from patentlens.operators.corpus import CURRENT_COLUMNS, corpus, refresh_corpus


def _halves(spark, folder):
    records = spark.read.parquet(f"{folder}/app_records.parquet")
    pages = spark.read.parquet(f"{folder}/search_pages.parquet")
    cut = records.select(F.percentile_approx("received_at", 0.5).alias("c")).first()["c"]
    return records, pages, records.where(F.col("received_at") < F.lit(cut)), \
        records.where(F.col("received_at") >= F.lit(cut))


def test_refresh_equals_full_rebuild(spark, sf001):
    records, pages, old, new = _halves(spark, sf001)
    assert old.count() > 0 and new.count() > 0
    full = sorted(corpus(records, pages).select(*CURRENT_COLUMNS).collect())
    merged = sorted(refresh_corpus(corpus(old, pages), new, pages).select(*CURRENT_COLUMNS).collect())
    assert merged == full


def test_refresh_on_odd_rows(spark, odd):
    records, pages, old, new = _halves(spark, odd)
    full = sorted(corpus(records, pages).select(*CURRENT_COLUMNS).collect())
    merged = sorted(refresh_corpus(corpus(old, pages), new, pages).select(*CURRENT_COLUMNS).collect())
    assert merged == full


def test_refresh_with_nothing_new_keeps_the_table(spark, sf001):
    records, pages, _, _ = _halves(spark, sf001)
    current = corpus(records, pages)
    merged = refresh_corpus(current, records.limit(0), pages)
    assert sorted(merged.select(*CURRENT_COLUMNS).collect()) == sorted(current.select(*CURRENT_COLUMNS).collect())
