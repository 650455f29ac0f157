"""Sinks round-trip, and the corpus-wide audits agree with brute-force
Python versions computed from the same records."""

from __future__ import annotations

import bisect
import csv
import glob
import json
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from patentlens.plans import jobs
from patentlens.plans.feed import Feed
from patentlens.sources.sinks import (CSV_HEADERS, LEGACY_NAMES, RAW_HIT_FIELDS, TARGET_COLUMN, raw_hit_lines,
                                      read_processed, read_reports)
from tests.compare import diff, normalised_rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="patentlens-out-")


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------

def test_processed_company_table_round_trips(spark, odd):
    got = jobs.read_processed_tables(spark, odd, _fresh()).collect()
    want = jobs.company_due_diligence(spark, odd).collect()
    assert normalised_rows(got) == normalised_rows(want), diff(got, want)


def test_processed_table_counts_match_the_tables(spark, odd):
    counts = {(r["kind"], r["target"]): r["row_count"]
              for r in jobs.write_processed_tables(spark, odd, _fresh()).collect()}
    feed = Feed(spark, odd)
    want = {}
    for kind, col in [("company", "target_company"), ("keyword", "keyword"), ("cpc", "cpc_code"),
                      ("firm", "target_firm")]:
        for r in feed.table(kind).groupBy(col).count().collect():
            want[(kind, r[col])] = r["count"]
    assert counts == want


def test_reports_read_back_byte_for_byte(spark, sf001):
    got = jobs.write_reports(spark, sf001, _fresh()).collect()
    want = jobs.landscape_report(spark, sf001).collect()
    assert normalised_rows(got) == normalised_rows(want)


def test_landscape_reports_are_written_one_file_per_code(spark, odd):
    out = _fresh()
    want = {r.cpc_code: r.report for r in jobs.landscape_report(spark, odd, out).collect()}
    files = glob.glob(f"{out}/version=*/slug=*/target=*/*.txt")
    assert sorted(open(file, encoding="utf-8", newline="").read()[:-1] for file in files) == sorted(want.values()) and want


@pytest.mark.parametrize("kind", CSV_HEADERS)
def test_tables_saved_per_target_get_positions(spark, tmp_path, kind):
    """Made-up files of two targets, in the form of earlier project folders."""
    headers = [header for _, header in CSV_HEADERS[kind]]
    dates = ["2024-01-05", "", "2025-03-01", "2025-03-01"]
    for target in ("a", "b"):
        with open(tmp_path / LEGACY_NAMES[kind].replace("*", target), "w", newline="") as file:
            rows = csv.writer(file, lineterminator="\n")
            rows.writerow(headers)
            for n, date in enumerate(dates):
                rows.writerow([target if source == TARGET_COLUMN[kind] else date if source == "filing_date" else f' "x", {9 - n}\n' if source == "raw_status" else f"v{9 - n}"
                               for source, _ in CSV_HEADERS[kind]])
    found = sorted(jobs.read_legacy_tables(spark, str(tmp_path), kind).collect(), key=lambda r: (r[TARGET_COLUMN[kind]], r.pos))
    assert [(r[TARGET_COLUMN[kind]], r.pos, str(r.filing_date), r.raw_status) for r in found] == [
        (target, pos, date, f' "x", {9 - n}\n') for target in ("a", "b")
        for pos, (date, n) in enumerate([("2025-03-01", 3), ("2025-03-01", 2), ("2024-01-05", 0), ("None", 1)])]


def test_raw_hit_export_rerun_leaves_one_line_per_hit(spark, odd):
    out = _fresh()
    jobs.export_raw_hits(spark, odd, out).collect()
    lines = jobs.export_raw_hits(spark, odd, out).collect()
    hits = jobs.search_all_targets(spark, odd).collect()
    assert Counter((r["kind"], r["target"], r["pos"]) for r in lines) == \
        Counter((r["kind"], r["target"], r["pos"]) for r in hits)
    tag = {"company": "Search_Target_Company", "keyword": "Search_Keyword", "cpc": "CPC_Code",
           "firm": "Search_Target_LawFirm"}
    for r in lines:
        obj = json.loads(r["line"])
        assert obj[tag[r["kind"]]] == r["target"]
        assert obj["pos"] == r["pos"]
        assert list(obj)[-1] == "pos"
    docs = {(h["kind"], h["target"], h["pos"]): json.loads(h["doc"], parse_float=str) for h in Feed(spark, odd).hits()
            .join(Feed(spark, odd).corpus.select("record_id", "doc"), "record_id").collect()}
    for r in lines:
        obj, doc = json.loads(r["line"], parse_float=str), docs[r["kind"], r["target"], r["pos"]]
        assert {f: obj[f] for f in RAW_HIT_FIELDS if f in obj} == {f: doc[f] for f in RAW_HIT_FIELDS if f in doc}


def test_raw_hit_folder_holds_each_line_once_after_two_runs(spark, odd):
    out = _fresh()
    lines = jobs.export_raw_hits(spark, odd, out).count()
    jobs.export_raw_hits(spark, odd, out)
    assert spark.read.option("recursiveFileLookup", "true").text(out).count() == lines


def test_raw_hit_lines_keep_values_as_received(spark):
    # Made-up record: nested numbers and key order, a string that looks like a number, a null, a line break.
    doc = '{"x": 1, "applicationNumberText": "01\\"é", "assigneeBag": null,\n "applicationMetaData": {"b": 1.50,\n "a": [1e2, "\\u00e9", "~\\"2~"]}}'
    hits = spark.createDataFrame([("keyword", 'a "b"', None, 3, doc)],
                                 "kind string, target string, description string, pos int, doc string")
    line = raw_hit_lines(hits).first()["line"]
    assert "1.50" in line and "1e2" in line and "\n" not in line
    assert list(json.loads(line).items()) == [
        ("applicationNumberText", '01"é'), ("applicationMetaData", {"b": 1.5, "a": [100.0, "é", '~"2~']}), ("assigneeBag", None),
        ("Search_Keyword", 'a "b"'), ("Search_Target_Technology", None), ("pos", 3)]
    assert list(json.loads(line)["applicationMetaData"]) == ["b", "a"]


@pytest.mark.parametrize("job, kind, dashboard, reports", [
    ("company_due_diligence", "company", "dashboard_company", "diligence_memo"),
    ("keyword_landscape", "keyword", "dashboard_keyword", None),
    ("cpc_landscape", "cpc", "dashboard_cpc", "landscape_report"),
    ("firm_profile", "firm", "dashboard_firm", None)])
def test_pipelines_write_their_outputs_once(spark, odd, job, kind, dashboard, reports):
    out = _fresh()
    getattr(jobs, job)(spark, odd, out)
    rows = getattr(jobs, job)(spark, odd, out)
    [run] = glob.glob(f"{out}/version=*")
    columns = [c for c in rows.columns if c in read_processed(spark, run, kind).columns]
    assert normalised_rows(read_processed(spark, run, kind).select(columns).collect()) == \
        normalised_rows(rows.select(columns).collect())
    assert normalised_rows(spark.read.parquet(f"{run}/dashboard").collect()) == \
        normalised_rows(getattr(jobs, dashboard)(spark, odd).collect())
    if reports:
        want = getattr(jobs, reports)(spark, odd)
        assert normalised_rows(read_reports(spark, f"{run}/reports", want.columns[0]).collect()) == \
            normalised_rows(want.collect())


def test_ingest_writes_applications_and_quarantine(spark, odd):
    out = _fresh()
    good = jobs.ingest_applications(spark, odd, out).count()
    written = spark.read.parquet(glob.glob(f"{out}/version=*")[0])
    assert written.where("reason IS NULL").count() == good
    assert {r["record_id"] for r in written.where("reason IS NOT NULL").collect()} == \
        {r["record_id"] for r in jobs.quarantine(spark, odd).collect()}


def test_current_state_stream_restarts_without_repeats(spark, odd):
    from patentlens.streaming.jobs import stream_current_applications, stream_quarantine
    work = _fresh()
    first = stream_current_applications(spark, odd, work).collect()
    again = stream_current_applications(spark, odd, work).collect()
    want = jobs.current_applications(spark, odd).collect()
    assert normalised_rows(first) == normalised_rows(want), diff(first, want)
    assert normalised_rows(again) == normalised_rows(want), diff(again, want)
    assert len({r["app_number"] for r in again}) == len(again)
    bad = stream_quarantine(spark, work).collect()
    want_bad = jobs.quarantine(spark, odd).collect()
    assert Counter(r["record_id"] for r in bad) == Counter(r["record_id"] for r in want_bad)


# ---------------------------------------------------------------------------
# Audits against brute force
# ---------------------------------------------------------------------------

NAME_KEYS = {"assigneeNameText", "applicantNameText", "orgName", "entityName", "organizationName"}


def _py_norm(text: str) -> str:
    return re.sub(r"(?:[^\w]|_)+", " ", text.lower()).strip()


def _names(node, out):
    if isinstance(node, dict):
        for k, v in node.items():
            if k in NAME_KEYS and isinstance(v, str):
                n = _py_norm(v)
                if n:
                    out.add(n)
            _names(v, out)
    elif isinstance(node, list):
        for v in node:
            _names(v, out)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_party_name_components_match_union_find(spark, which, request):
    folder = request.getfixturevalue(which)
    docs = Feed(spark, folder).corpus.select("record_id", "doc").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    records = Counter()
    for r in docs:
        names = sorted(_names(json.loads(r["doc"]), set()))
        for n in names:
            parent.setdefault(n, n)
            records[n] += 1
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        smallest = min(group)
        for n in group:
            want[n] = (smallest, len(group), records[n])
    got = {r["name"]: (r["component"], r["size"], r["records"])
           for r in jobs.party_name_components(spark, folder).collect()}
    assert got == want


def _good_records(folder):
    recs = pq.read_table(f"{folder}/app_records.parquet").to_pylist()
    pages = {p["page_id"]: p for p in pq.read_table(f"{folder}/search_pages.parquet").to_pylist()}
    out = []
    for r in recs:
        try:
            obj = json.loads(r["doc"])
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            out.append((r, obj, pages.get(r["page_id"], {})))
    return out


def test_repeated_applications_match_brute_force(spark, odd):
    groups = defaultdict(list)
    for r, obj, page in _good_records(odd):
        app = obj.get("applicationNumberText")
        if app is not None:
            groups[str(app) if not isinstance(app, str) else app].append((r, obj, page))
    want = {}
    for app, rows in groups.items():
        if len(rows) < 2:
            continue
        canon = {json.dumps(o, sort_keys=True, separators=(",", ":")) for _, o, _ in rows}
        kinds = sorted({p.get("kind") for _, _, p in rows if p.get("kind") is not None})
        times = [r["received_at"] for r, _, _ in rows]
        want[app] = (len(rows), len(canon), kinds, min(times), max(times))
    got = {r["app_number"]: (r["copies"], r["distinct_docs"], list(r["kinds"]), r["first_at"], r["last_at"])
           for r in jobs.repeated_applications(spark, odd).collect()}
    assert set(got) == set(want)
    for app, (copies, distinct, kinds, first, last) in want.items():
        g = got[app]
        assert (g[0], g[1], g[2]) == (copies, distinct, kinds), app
        assert g[3].replace(tzinfo=None) == first.replace(tzinfo=None)
        assert g[4].replace(tzinfo=None) == last.replace(tzinfo=None)


def test_approximate_distinct_apps_within_five_percent(spark, sf001, duck_sf001):
    exact = dict(duck_sf001.execute("""
        SELECT firm, count(DISTINCT app_number) FROM (
            SELECT CASE WHEN json_type(doc, '$.correspondenceAddressBag') = 'ARRAY'
                             AND json_array_length(doc, '$.correspondenceAddressBag') > 0
                        THEN coalesce(json_extract_string(doc, '$.correspondenceAddressBag[0].nameLineOneText'),
                                      'Unknown')
                        ELSE 'Unknown / Pro Se' END AS firm,
                   json_extract_string(doc, '$.applicationNumberText') AS app_number
            FROM app_records r JOIN search_pages p USING (page_id)
            WHERE p.envelope = 'patentFileWrapperDataBag' AND json_valid(r.doc) AND json_type(r.doc) = 'OBJECT')
        WHERE app_number IS NOT NULL GROUP BY firm""").fetchall())
    got = {r["firm"]: r["apps_estimate"] for r in jobs.approx_distinct_apps_by_firm(spark, sf001).collect()}
    assert set(got) == set(exact)
    for firm, n in exact.items():
        assert abs(got[firm] - n) <= 0.05 * n, (firm, got[firm], n)


def test_filing_date_quantiles_are_dates_near_their_ranks(spark, sf001):
    dates = defaultdict(list)
    for r in jobs.company_due_diligence(spark, sf001).collect():
        if r["filing_date"] is not None:
            dates[r["target_company"]].append(r["filing_date"])
    got = {r["target_company"]: r for r in jobs.filing_date_quantiles(spark, sf001).collect()}
    assert set(got) == set(dates)
    for company, ds in dates.items():
        ds.sort()
        n = len(ds)
        row = got[company]
        assert row["dated"] == n
        slack = max(1, 0.01 * n)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            value = row[col]
            assert value in ds
            lo, hi = bisect.bisect_left(ds, value), bisect.bisect_right(ds, value) - 1
            target = q * (n - 1)
            assert lo - slack <= target <= hi + slack, (company, col)


def test_technology_term_matches_agree_with_python(spark, sf001):
    import regex

    terms = sorted(pq.read_table(f"{sf001}/tech_terms.parquet").to_pylist(), key=lambda r: r["term_id"])
    prio = {}
    for t in terms:
        prio[t["category"]] = min(t["priority"], prio.get(t["category"], t["priority"]))
    cat_order = sorted(prio, key=lambda c: (prio[c], c))

    def expected(title):
        if title is None or title == "Unknown":
            return "Other / General", 0, []
        low = title.lower()
        words = set(regex.findall(r"[\p{L}\p{N}]+", low))
        hits = []
        for t in terms:
            term = t["term"].lower()
            if " " in term:
                pts = 2 if term in low else 0
            else:
                pts = 1 if words & {f.lower() for f in (t["forms"] or [term])} else 0
            if pts:
                hits.append((t["category"], t["term"], pts))
        hits.sort(key=lambda h: cat_order.index(h[0]))
        score = Counter()
        for cat, _, pts in hits:
            score[cat] += pts
        best = max(((score[c], -prio[c], c) for c in cat_order), default=(0, 0, ""))
        area = best[2] if best[0] > 0 else "Other / General"
        return area, best[0], hits

    got = jobs.technology_term_matches(spark, sf001).collect()
    assert got
    for r in got:
        area, score, hits = expected(r["title"])
        assert (r["tech_area"], r["best_score"]) == (area, score), r
        assert [(m["category"], m["term"], m["points"]) for m in r["matched_terms"]] == hits, r
