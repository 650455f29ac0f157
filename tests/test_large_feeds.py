"""What keeps searches and comparisons in bounds on large feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame

from patentlens.operators.corpus import corpus
from patentlens.operators.search import _searched_text, match_targets, possible_matches, target_keys
from patentlens.plans import jobs
from patentlens.plans.feed import Feed
from patentlens.plans.pipelines import TABLES
from patentlens.streaming.jobs import stream_new_hits

TARGETS = [("company", "Quorvex Holdings"), ("company", "Belmire Holdings, Inc."), ("company", "Tandril Holdings")]


def test_common_words_of_names_bring_no_candidates(spark):
    # Made-up records: all owners are some "Holdings", one is watched.
    names = [f"Owner{i} Holdings" for i in range(50)] + ["Quorvex  Holdings", "Belmire Holdings, Inc.", "A \\u0042elmire Holdings Inc"]
    records = spark.createDataFrame([(i, str(i), None, f'{{"assigneeBag": [{{"assigneeNameText": "{n}"}}], "x": "y"}}') for i, n in enumerate(names)],
                                    "record_id long, app_number string, filing_date date, doc string")
    targets = spark.createDataFrame(TARGETS, "kind string, target string")
    held = possible_matches(records, target_keys(targets), ["any"]).select("record_id").distinct()
    assert {r.record_id for r in held.collect()} == {50, 51, 52}
    found = {(r.target, r.record_id) for r in match_targets(records, targets).collect()}
    assert found == {("Quorvex Holdings", 50), ("Belmire Holdings, Inc.", 51)}


def test_long_watch_lists_find_the_same(spark, sf0001, monkeypatch):
    feed = Feed(spark, sf0001)
    few = set(map(tuple, match_targets(feed.corpus, feed.targets).collect()))
    monkeypatch.setattr("patentlens.operators.search.MAX_LISTED_KEYS", 3)
    assert set(map(tuple, match_targets(feed.corpus, feed.targets).collect())) == few and few


def test_documents_are_not_sorted_before_they_are_dealt_out(spark, sf0001):
    raw = Feed(spark, sf0001).raw
    plan = corpus(raw.app_records, raw.search_pages, ["doc"])._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange hashpartitioning(app_number"):]
    assert "SortAggregate" in plan and "SortAggregate" not in before_shuffle


def test_documents_are_not_sorted_to_join_their_hits(spark, sf0001):
    rows = Feed(spark, sf0001).hit_rows("keyword", columns=["doc"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_keywords_are_searched_without_reading_documents(spark, sf0001, monkeypatch):
    def text_of(scope):
        assert scope == "title"
        return _searched_text(scope)
    monkeypatch.setattr("patentlens.operators.search._searched_text", text_of)
    monkeypatch.setattr("patentlens.plans.feed.stored_table", lambda build, *_: build())
    assert Feed(spark, sf0001).hits(["keyword"]).count() > 0


@pytest.mark.parametrize("kind", ["keyword", "firm"])
def test_no_documents_are_moved_to_join_their_hits(spark, sf0001, kind, monkeypatch):
    joined = []
    hit_rows = Feed.hit_rows
    monkeypatch.setattr(Feed, "hit_rows", lambda *args: joined.append(hit_rows(*args)) or joined[-1])
    TABLES[kind](Feed(spark, sf0001))
    assert joined and "doc" not in joined[0].columns


def test_long_keyword_lists_give_the_same_table(spark, sf0001, monkeypatch):
    few = sorted(map(str, TABLES["keyword"](Feed(spark, sf0001)).collect()))
    monkeypatch.setattr("patentlens.operators.search.MAX_LISTED_KEYS", 3)
    assert sorted(map(str, TABLES["keyword"](Feed(spark, sf0001)).collect())) == few and few


def test_applications_are_written_without_sorting_documents(spark, sf0001, tmp_path, monkeypatch):
    open_files = []
    publish = jobs.S.publish

    def publish_noting(*args):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return publish(*args)
    monkeypatch.setattr(jobs.S, "publish", publish_noting)
    assert jobs.ingest_applications(spark, sf0001, str(tmp_path)).count() > 0
    assert open_files == [2] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_stream_batches_are_not_cached(spark, sf0001, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch with its documents may not fit in memory")
    monkeypatch.setattr(DataFrame, "persist", refuse)
    assert stream_new_hits(spark, sf0001).count() > 0
