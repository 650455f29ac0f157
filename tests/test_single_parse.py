"""Each record's text is parsed, searched and resolved once, whatever filters follow."""

from __future__ import annotations

from pyspark.sql import functions as F

from patentlens.operators.parties import COMPANY_KEY_FRAGMENTS, with_members
from patentlens.operators.records import wrapper_records
from patentlens.operators.search import match_targets, possible_matches, target_keys
from patentlens.plans import jobs
from patentlens.plans.feed import Feed


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_repeat_the_parsing(spark, sf0001):
    raw = Feed(spark, sf0001).raw
    records = wrapper_records(raw.app_records, raw.search_pages).where(F.col("app_number").isNotNull())
    assert not [line for line in _plan(records).splitlines() if "Filter" in line and "from_json" in line]


def test_phrases_stay_within_one_value(spark):
    # Records made up for the test.
    docs = [(1, '{"a": "Acme", "b": "Holdings"}'), (2, '{"a": ["x", "ACME, Holdings"]}'), (3, '{"acme holdings": "x", "n": 7}'),
            (4, '{"a": "say \\"Acme Holdings\\""}'), (5, '{"a": "acme holdings:", "b": "7"}')]
    records = spark.createDataFrame(docs, "record_id long, doc string").selectExpr(
        "record_id", "string(record_id) AS app_number", "date'2020-01-01' AS filing_date", "doc")
    targets = spark.createDataFrame([("company", "Acme Holdings"), ("company", "7")], "kind string, target string")
    found = {(r["target"], r["record_id"]) for r in match_targets(records, targets).collect()}
    assert found == {("Acme Holdings", 2), ("Acme Holdings", 4), ("Acme Holdings", 5), ("7", 5)}
    # The text that was searched decides alone; the document is not needed again.
    assert "doc" not in possible_matches(records, target_keys(targets), ["any"]).columns


def test_only_members_that_may_be_wanted_are_decoded(spark):
    # The second key hides its name behind an escape.
    text = '{"x": {"orgName": "A", "\\u006frgName": "B"}, "city": "C", "orgName": {"y": "orgName"}, "n": 5}'
    rows = spark.createDataFrame([(text,)], "text string")
    members = with_members(rows, "m", F.col("text"), COMPANY_KEY_FRAGMENTS).first()["m"]
    assert [(m["key"], m["value"]) for m in members] == [("orgName", "A"), ("orgName", "B")]


def test_clients_are_resolved_before_the_walk(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "clients_near_firms", lambda pairs, targets: pairs)
    assert "from_json" not in _plan(jobs.likely_next_clients(spark, sf0001).where("client <> ''"))
