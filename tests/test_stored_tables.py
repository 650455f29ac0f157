"""Stored tables refreshed with new records equal tables built from all records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patentlens.operators.corpus import CURRENT_COLUMNS, corpus
from patentlens.plans import jobs
from patentlens.plans.corpus_store import feed_files, received_since
from patentlens.plans.feed import Feed, numbered_hits
from patentlens.plans.pipelines import TABLES
from patentlens.plans.refresh import read_version, write_full_version
from tests.compare import diff, normalised_rows


def _same(a, b):
    a, b = a.select(*b.columns).collect(), b.collect()
    assert normalised_rows(a) == normalised_rows(b), diff(a, b)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_refresh_equals_full_rebuild(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    feed = Feed(spark, folder)
    micros = feed.raw.app_records.select(F.percentile_approx(F.unix_micros("received_at"), 0.8)).first()[0]
    since = dt.datetime.fromtimestamp(micros // 1_000_000, dt.timezone.utc)
    changes = jobs.stored_tables_refresh(spark, folder, since, str(tmp_path))
    runs = [str(next((tmp_path / step).glob("version=*"))) for step in ("last", "refreshed")]

    _same(read_version(spark, runs, "hits"), feed.all_hits)
    for kind in TABLES:
        _same(read_version(spark, runs, kind), feed.table(kind))

    # The changes, worked out from the hits and current records of both versions.
    def version(corpus_rows, hits):
        records = {r.app_number: r.record_id for r in corpus_rows.select("app_number", "record_id").collect()}
        return records, {(h.kind, h.target, h.app_number) for h in hits.collect()}
    old_records, old_hits = version(spark.read.parquet(f"{runs[0]}/corpus"), spark.read.parquet(f"{runs[0]}/hits"))
    new_records, new_hits = version(feed.corpus, feed.all_hits)
    want = {(*hit, "updated" if hit in old_hits and hit in new_hits else "added" if hit in new_hits else "removed",
             old_records.get(hit[2]), new_records[hit[2]])
            for hit in old_hits | new_hits if old_records.get(hit[2]) != new_records[hit[2]]}
    got = changes.collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want

    # Targets without changed hits are not written again, nor is anything by a second call.
    touched = {(r.kind, r.target) for r in got}
    assert {(r.kind, r.target) for r in spark.read.parquet(f"{runs[1]}/hits").collect()} <= touched
    files = sorted((p, p.stat().st_mtime_ns) for p in tmp_path.rglob("*"))
    jobs.stored_tables_refresh(spark, folder, since, str(tmp_path)).collect()
    assert files == sorted((p, p.stat().st_mtime_ns) for p in tmp_path.rglob("*"))


def test_a_full_version_is_searched_once(spark, sf0001, tmp_path, monkeypatch):
    searched = []

    def numbered(matches, targets):
        searched.append("doc" in matches._jdf.queryExecution().optimizedPlan().toString())
        return numbered_hits(matches, targets)
    monkeypatch.setattr("patentlens.plans.refresh.numbered_hits", numbered)
    feed = Feed(spark, sf0001)
    write_full_version(feed, feed.raw.app_records, str(tmp_path / "run"))
    assert searched == [False]


def test_new_files_are_merged_into_the_stored_corpus(spark, sf0001, tmp_path):
    records = spark.read.parquet(f"{sf0001}/app_records.parquet")
    pages = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    feed_dir = str(tmp_path)
    for name in ("watch_targets", "tech_terms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{feed_dir}/{name}.parquet")
    day = F.col("page_id") % 3

    def receive(n):
        records.where(day == n).write.mode("append").parquet(f"{feed_dir}/app_records.parquet")
        pages.where(day == n).write.mode("append").parquet(f"{feed_dir}/search_pages.parquet")
        files = feed_files(spark, feed_dir)
        return spark.createDataFrame(files.collect(), files.schema)

    first = receive(0)
    jobs.current_applications(spark, feed_dir).collect()
    second = receive(1)
    raw = Feed(spark, feed_dir).raw
    assert received_since(spark, raw, second, first).count() == records.where(day == 1).count()
    _same(jobs.current_applications(spark, feed_dir), corpus(raw.app_records, raw.search_pages).select(*CURRENT_COLUMNS))

    # A page that arrives after its records makes old records count, so all are read again.
    records.where(day == 2).write.mode("append").parquet(f"{feed_dir}/app_records.parquet")
    jobs.current_applications(spark, feed_dir).collect()
    files = feed_files(spark, feed_dir)
    third = spark.createDataFrame(files.collect(), files.schema)
    pages.where(day == 2).write.mode("append").parquet(f"{feed_dir}/search_pages.parquet")
    assert received_since(spark, Feed(spark, feed_dir).raw, feed_files(spark, feed_dir), third) is None
    _same(jobs.current_applications(spark, feed_dir), corpus(records, pages).select(*CURRENT_COLUMNS))
