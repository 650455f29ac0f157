"""Histories, examiners, watch-list versions and prior art against plain-Python
versions over the same records."""

from __future__ import annotations

import datetime as dt
import json
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from patentlens.operators import records as R
from patentlens.operators.history import application_history
from patentlens.plans import jobs
from patentlens.plans.feed import Feed


def _category(status: str | None) -> str:
    text = (status or "").upper()
    for needles, name in [(("PROVISIONAL",), "Provisional"), (("PCT", "INTERNATIONAL"), "PCT (Intl)"),
                          (("PATENTED", "ISSUED", "ALLOW"), "Granted"), (("ABANDON",), "Abandoned")]:
        if any(n in text for n in needles):
            return name
    return "Pending"


def _date(text) -> dt.date | None:
    if isinstance(text, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?", text, re.S):
        try:
            return dt.date.fromisoformat(text[:10])
        except ValueError:
            pass
    return None


def _owner(doc: dict) -> str:
    for bag, name in [("assigneeBag", "assigneeNameText"), ("applicantBag", "applicantNameText")]:
        if isinstance(doc.get(bag), list) and doc[bag]:
            value = (doc[bag][0] or {}).get(name)
            return value.upper() if value is not None else "UNASSIGNED"
    return "Unassigned"


def _firm(doc: dict) -> str:
    bag = doc.get("correspondenceAddressBag")
    if not bag:
        return "Unknown / Pro Se"
    value = (bag[0] or {}).get("nameLineOneText")
    return "Unknown" if value is None else value


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def feed(request):
    """(folder, records per app number in order of arrival)"""
    folder = request.getfixturevalue(request.param)
    envelopes = {p["page_id"]: p["envelope"] for p in pq.read_table(f"{folder}/search_pages.parquet").to_pylist()}
    by_app = defaultdict(list)
    for r in pq.read_table(f"{folder}/app_records.parquet").to_pylist():
        try:
            doc = json.loads(r["doc"])
        except ValueError:
            continue
        if isinstance(doc, dict) and envelopes.get(r["page_id"]) == R.WRAPPER and doc.get("applicationNumberText"):
            by_app[doc["applicationNumberText"]].append((r["received_at"].replace(tzinfo=None), r["record_id"], doc))
    return folder, {app: sorted(rows, key=lambda r: r[:2]) for app, rows in by_app.items()}


def _md(doc: dict) -> dict:
    return doc.get("applicationMetaData") or {}


@pytest.mark.parametrize("hot_rows", [1_000_000, 2])
def test_periods_match_a_walk_through_the_records(spark, feed, hot_rows):
    folder, by_app = feed
    want = {}
    for app, rows in by_app.items():
        periods = []
        for at, _, doc in rows:
            state = (_md(doc).get("applicationStatusDescriptionText"), _owner(doc), _firm(doc))
            if periods and periods[-1][0] == state:
                periods[-1][3] += 1
            else:
                if periods:
                    periods[-1][2] = at
                periods.append([state, at, None, 1])
        for n, (state, since, until, count) in enumerate(periods, 1):
            want[app, n] = (*state, _category(state[0]), since, until, count)
    raw = Feed(spark, folder).raw
    found = application_history(R.wrapper_records(raw.app_records, raw.search_pages), hot_rows)
    got = {(r["app_number"], r["period"]): (r["raw_status"], r["owner"], r["firm"], r["category"], r["valid_from"],
                                           r["valid_to"], r["records"]) for r in found.collect()}
    assert got == want


def test_examiners_match_a_count_by_hand(spark, feed):
    folder, by_app = feed
    groups = defaultdict(list)
    for rows in by_app.values():
        doc = rows[-1][2]
        name = (_md(doc).get("examinerNameText") or "").strip().upper()
        if name:
            rejections = [e for e in doc.get("eventDataBag") or [] if e and e.get("eventCode") in ("CTNF", "CTFR")]
            dates = [d for d in (_date(e.get("eventDate")) for e in rejections) if d]
            filed = _date(_md(doc).get("filingDate"))
            groups[name].append((_category(_md(doc).get("applicationStatusDescriptionText")), len(rejections),
                                 (min(dates) - filed).days if dates and filed else None))
    want = {}
    for name, rows in groups.items():
        granted, abandoned = [sum(r[0] == c for r in rows) for c in ("Granted", "Abandoned")]
        days = [r[2] for r in rows if r[2] is not None]
        want[name] = (len(rows), granted, abandoned,
                      pytest.approx(100 * granted / (granted + abandoned) if granted + abandoned else 0.0),
                      pytest.approx(sum(r[1] for r in rows) / len(rows)), statistics.median(days) if days else None)
    got = {r["examiner"]: tuple(r)[1:] for r in jobs.examiner_statistics(spark, folder).collect()}
    assert got == want and want


def _norm(text: str | None) -> str:
    return " " + re.sub(r"(?:[^\w]|_)+", " ", (text or "").lower()) + " "


def test_prior_art_matches_all_pairs(spark, feed):
    folder, by_app = feed
    apps = {}
    for app, rows in by_app.items():
        doc = rows[-1][2]
        codes = {re.sub(r"\s", "", c["cpcClassificationCode"]).upper() for c in doc.get("cpcClassificationBag") or []
                 if c and c.get("cpcClassificationCode") is not None}
        apps[app] = (_date(_md(doc).get("filingDate")), codes, _norm(_owner(doc)).strip(), set(_norm(_md(doc).get("inventionTitle")).split()))
    want = {}
    for app in {r["app_number"] for r in jobs.search_company(spark, folder, 10**9).collect()}:
        filed, codes, owner, words = apps[app]
        found = []
        for other, (date, other_codes, other_owner, other_words) in apps.items():
            if filed and date and date < filed and codes & other_codes and owner != other_owner and words and other_words:
                similarity = len(words & other_words) / len(words | other_words)
                if similarity >= 0.3:
                    found.append((-similarity, -date.toordinal(), other))
        for rank, (similarity, _, other) in enumerate(sorted(found)[:5], 1):
            want[app, rank] = (other, pytest.approx(-similarity))
    got = {(r["app_number"], r["rank"]): (r["candidate"], r["similarity"])
           for r in jobs.prior_art_candidates(spark, folder, min_similarity=0.3).collect()}
    assert got == want and want


def test_keyword_finds_match_the_edits(spark, feed):
    """Keyword targets, whose matching is a plain phrase test on the title."""
    folder, by_app = feed
    edits = [e for e in pq.read_table(f"{folder}/watch_edits.parquet").to_pylist()
             if e["list_name"] != "firm_bank" and (e["target"] or "").strip() and not e["target"].strip().startswith("#")]
    moments = sorted({e["edited_at"].replace(tzinfo=None) for e in edits})
    per_target = defaultdict(dict)
    for e in sorted(edits, key=lambda e: (e["edited_at"], e["edit_id"])):
        if e["kind"] == "keyword":
            per_target[e["target"].strip()][e["edited_at"].replace(tzinfo=None)] = e["action"]
    want = {}
    for target, actions in per_target.items():
        for app, rows in by_app.items():
            seen = [at for at, _, doc in rows if _norm(target) in _norm(_md(doc).get("inventionTitle"))]
            if not seen or _norm(target) not in _norm(_md(rows[-1][2]).get("inventionTitle")):
                continue
            first = min(seen)
            before = [a for m, a in actions.items() if m <= first]
            later = [m for m, a in actions.items() if m > first and a == "add"]
            found = first if before and before[-1] == "add" else min(later, default=None)
            if found:
                want[target, app] = (first, found, sum(m <= found for m in moments),
                                     "new target" if found > first else "new application")
    got = {(r["target"], r["app_number"]): (r["first_seen"], r["found_at"], r["version"], r["cause"])
           for r in jobs.hits_by_watch_version(spark, folder).where("kind = 'keyword'").collect()}
    assert got == want and want
