"""Files of earlier project folders load as Python's own readers see them."""

from __future__ import annotations

import csv
import io
import json
import re

import pyarrow.parquet as pq
import pytest

from patentlens.operators.saved_searches import compare_with_saved
from patentlens.plans import jobs
from patentlens.plans.feed import Feed
from patentlens.sources import saved_files as S


@pytest.fixture(scope="module")
def files(sf001):
    return pq.read_table(f"{sf001}/saved_files.parquet").to_pylist()


def _csv(content: str) -> list[list[str | None]]:
    return [[v or None for v in row] for row in csv.reader(io.StringIO(content, newline="")) if row]


def test_search_results_match_json(spark, sf001, files):
    want = {}
    for f in files:
        if re.search(r"/(company|kw|cpc|firm)_[^/]*_raw\.json$", f["path"]):
            for pos, hit in enumerate(json.loads(f["content"])):
                if isinstance(hit, dict):
                    md = hit.get("applicationMetaData") or {}
                    tags = [hit[t] for t in S.TARGET_TAGS.values() if hit.get(t) is not None]
                    want[f["file_id"], pos] = (tags[0] if tags else "Unknown", hit.get("applicationNumberText"),
                                               md.get("inventionTitle"))
    got = {(r["file_id"], r["pos"]): (r["target"], r["app_number"], r["title"])
           for r in jobs.import_raw_hit_files(spark, sf001).collect()}
    assert got == want and want


def test_odd_search_results(spark):
    # Made-up files: elements that are no objects, text after the array, a file cut short.
    made = spark.createDataFrame([
        (1, "a/company_x_raw.json", '[{"applicationNumberText":"7"}, "{\\"a\\":1}", null, 3, [1], {}]'),
        (2, "company_y_raw.json", "[] tail"), (3, "kw_z_raw.json", "[]"), (4, "cpc_z_raw.json", '[{"a":1}'),
        (5, "firm_z_raw.json", ""), (6, "notes.json", "[{}]")], "file_id long, path string, content string")
    hits, bad = S.read_raw_hit_files(made)
    assert {(r["file_id"], r["pos"], r["app_number"]) for r in hits.collect()} == {(1, 0, "7"), (1, 5, None)}
    assert {r["file_id"]: r["reason"] for r in bad.collect()} == {2: "broken JSON", 4: "broken JSON", 5: "empty file"}


def test_processed_tables_match_csv(spark, sf001, files):
    want = {}
    for f in files:
        if re.search(r"_(diligence_data|landscape|profile)\.csv$", f["path"]):
            header, *rows = _csv(f["content"])
            for pos, row in enumerate(rows):
                saved = dict(zip([h.strip().lower() for h in header], row))
                want[f["file_id"], pos] = [next((saved[h] for h in headers if saved.get(h) is not None), None)
                                           for name, headers in S.PROCESSED_COLUMNS.items() if name != "filing_date"]
    columns = [c for c in S.PROCESSED_COLUMNS if c != "filing_date"]
    got = {(r["file_id"], r["pos"]): [r[c] for c in columns] for r in jobs.import_processed_files(spark, sf001).collect()}
    assert got == want and want


def test_odd_csv_fields(spark):
    # Made-up file: columns in another order, line breaks and quotes in fields, CRLF, a blank line.
    text = ' Title ,Target_Company,Filing_Date\r\n"a ""b"",\nc",X ,2024-02-30\r\n\r\n"",None,2024-02-29'
    made = spark.createDataFrame([(1, "x_diligence_data.csv", text)], "file_id long, path string, content string")
    rows = S.read_processed_files(made).orderBy("pos").collect()
    assert [(r["pos"], r["title"], r["target"], str(r["filing_date"]), r["law_firm"]) for r in rows] == [
        (0, 'a "b",\nc', "X ", "None", None), (1, None, "None", "2024-02-29", None)]


def test_watch_lists_match_csv(spark, sf001, files):
    want = {}
    for f in files:
        if re.search(r"/(companies|tech_keywords|cpc_codes|law_firms)\.csv$", f["path"]):
            for row in _csv(f["content"])[1:]:
                target, description = [(v or "").strip() for v in [*row, None][:2]]
                if target and not target.startswith("#"):
                    want.setdefault((f["file_id"], target), description or None)
    got = {(r["file_id"], r["target"]): r["description"] for r in jobs.import_watch_lists(spark, sf001).collect()}
    assert got == want and want


def test_saved_searches_against_the_corpus(spark, sf001):
    """Phrases in titles and in any text, and codes; firms are also searched by their partners' names."""
    def norm(text) -> str:
        return " " + re.sub(r"(?:[^\w]|_)+", " ", (text or "").lower()) + " "

    def strings(value) -> list[str]:
        if isinstance(value, dict):
            value = list(value.values())
        return [value] if isinstance(value, str) else [s for part in value for s in strings(part)] if isinstance(value, list) else []

    corpus = {r.app_number: r for r in Feed(spark, sf001).corpus.collect()}
    texts = {app: (norm(r.title), {re.sub(r"\s", "", c).upper() for c in r.codes}, "|".join(map(norm, strings(json.loads(r.doc)))))
             for app, r in corpus.items()}
    saved = {}
    for r in sorted(jobs.import_raw_hit_files(spark, sf001).collect(), key=lambda r: (r.file_id, r.pos)):
        if r.target.strip() not in ("", "Unknown"):
            found = saved.setdefault((r.kind, r.target.strip()), {})
            if r.app_number is not None:
                found[r.app_number] = (r.category, r.owner, r.firm)
    want = {}
    for (kind, target), then in saved.items():
        found = {app for app, (title, codes, everything) in texts.items() if {
            "keyword": norm(target) in title, "cpc": re.sub(r"\s", "", target).upper() in codes}.get(kind, norm(target) in everything)}
        for app in found | then.keys():
            now = (corpus[app].category, corpus[app].owner, corpus[app].firm) if app in found else None
            change = "new" if app not in then else "gone" if not now else "same" if now == then[app] else "changed"
            want[kind, target, app] = (change, then[app][0] if app in then else None, now and now[0])
    got = {(r.kind, r.target, r.app_number): (r.change, r.old_category, r.new_category) for r in jobs.rerun_saved_searches(spark, sf001).collect()}
    assert {k: v for k, v in got.items() if k[0] != "firm"} == {k: v for k, v in want.items() if k[0] != "firm"} != {}
    assert {change for change, _, _ in got.values()} >= {"new", "gone", "changed"}
    assert all(got.get(k) == v for k, v in want.items() if v[0] in ("new", "same", "changed"))


def test_saved_rows_that_are_the_same(spark):
    # Made-up hits: the later file counts, and two nulls are equal.
    saved = spark.createDataFrame([(1, 0, "cpc", " A ", "7", "Pending", "X", None), (2, 0, "cpc", "A", "7", None, "X", None),
                                   (2, 1, "cpc", "A", None, None, "X", None), (2, 2, "cpc", " ", "8", None, "X", None)],
                                  "file_id long, pos int, kind string, target string, app_number string, category string, owner string, firm string")
    matches = spark.createDataFrame([("cpc", "A", "7")], "kind string, target string, app_number string")
    corpus = saved.where("pos = 0 and file_id = 2").select("app_number", "category", "owner", "firm")
    assert list(map(tuple, compare_with_saved(saved, matches, corpus).collect())) == [("cpc", "A", "7", "same", None, None)]
