"""Feeds stored as part files, strict JSON, large vocabularies, the memo."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from patentlens.operators.records import is_json_object, parse_top
from patentlens.operators.technology import load_vocabulary, technology_scores
from patentlens.plans import jobs


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The smallest feed with its records in three part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("search_pages", "watch_targets", "tech_terms"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    spark.read.parquet(f"{sf0001}/app_records.parquet").repartition(3).write.parquet(f"{folder}/app_records.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["stream_current_applications", "stream_records_per_hour", "stream_new_hits"])
def test_streams_read_part_files(spark, sf0001, parts, name):
    whole = getattr(jobs, name)(spark, sf0001)
    assert getattr(jobs, name)(spark, parts).count() == whole.count() > 0


def test_only_whole_json_objects_are_records(spark):
    # Made-up documents: three sound ones, then deliberately malformed ones.
    docs = ['{"a":1}', ' {\n "a": {"b": [1, 2]}\n}\n', "{}", "{'a':1}", '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
            '{"a":NaN}', "null", "[]", "", '{"a":']
    rows = spark.createDataFrame([(i, doc) for i, doc in enumerate(docs)], "i int, doc string")
    good = rows.where(is_json_object(parse_top(F.col("doc")), F.col("doc"))).collect()
    assert sorted(row.i for row in good) == [0, 1, 2]


def test_scores_for_thousands_of_categories(spark):
    terms = spark.range(5001).select(
        F.col("id").alias("term_id"), F.format_string("area %d", "id").alias("category"), F.lit(1).alias("priority"),
        F.format_string("term%d", "id").alias("term"), F.array(F.format_string("term%d", "id")).alias("forms"))
    titles = spark.createDataFrame([("1", "A term7 device"), ("2", None)], "app_number string, title string")
    scores = technology_scores(titles, load_vocabulary(terms))
    assert scores.groupBy("app_number").count().where("count = 5001").count() == 2
    assert [row.category for row in scores.where("score > 0").collect()] == ["area 7"]


def test_memo_states_the_portfolio(spark, sf0001):
    health = {row.target_company: row for row in jobs.portfolio_health(spark, sf0001).collect()}
    memos = jobs.diligence_memo(spark, sf0001).collect()
    assert {memo.target_company for memo in memos} == set(health)
    for memo in memos:
        row = health[memo.target_company]
        assert f"{row.total} applications: {row.granted} granted, {row.pending} pending" in memo.report
