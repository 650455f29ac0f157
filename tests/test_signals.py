"""Conflicts of counsel, counts by classification and allowance forecasts
against plain-Python versions over the same applications."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from patentlens.plans import jobs
from patentlens.plans.feed import Feed

AS_OF = dt.date(2026, 12, 1)


def date_of(text) -> dt.date | None:
    if isinstance(text, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?", text, re.S):
        try:
            return dt.date.fromisoformat(text[:10])
        except ValueError:
            pass
    return None


def events_of(doc: dict) -> list[tuple[str | None, dt.date]]:
    found = [(e.get("eventCode"), date_of(e.get("eventDate"))) for e in doc.get("eventDataBag") or [] if e]
    return [event for event in found if event[1]]


def compared(name: str) -> str:
    return re.sub(r"(?:[^\w]|_)+", " ", name.lower()).strip()


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def apps(request, spark):
    """(folder, application by number)"""
    folder = request.getfixturevalue(request.param)
    rows = Feed(spark, folder).corpus.select("app_number", "filing_date", "category", "owner", "codes", "doc").collect()
    return folder, {r.app_number: (r, json.loads(r.doc)) for r in rows}


def test_conflicts_match_a_day_by_day_count(spark, apps):
    folder, by_number = apps
    rows = jobs.company_due_diligence(spark, folder).collect()
    companies, days = defaultdict(set), defaultdict(list)
    for r in rows:
        companies[r.app_number].add(r.target_company)
    for r in rows:
        if r.filing_date and r.law_firm not in ("Unknown", "Unknown / Pro Se", "In-House Counsel / Internal") and compared(r.law_firm):
            end = max([r.filing_date, *(day for _, day in events_of(by_number[r.app_number][1]))])
            days[compared(r.law_firm), r.target_company].append((r.app_number, set(range(r.filing_date.toordinal(), end.toordinal() + 1))))
    want = set()
    for firm, a in days:
        for other, b in days:
            if firm == other and a < b:
                def running(company, but):
                    return set().union(*(span for app, span in days[firm, company] if but not in companies[app]))
                shared = running(a, b) & running(b, a)
                if shared:
                    want.add((firm, a, b, dt.date.fromordinal(min(shared)), dt.date.fromordinal(max(shared)), len(shared)))
    assert set(map(tuple, jobs.counsel_conflicts(spark, folder).collect())) == want and want


def test_classification_counts(spark, apps):
    folder, by_number = apps
    places = defaultdict(list)
    for app, _ in by_number.values():
        codes = [re.sub(r"\s", "", code).upper() for code in app.codes]
        codes = [code for code in codes if re.fullmatch("[A-Z][0-9]{2}[A-Z][0-9]+/[0-9]+", code)]
        for place in {("all", "") for _ in codes[:1]} | {p for c in codes for p in (
                ("section", c[0]), ("class", c[:3]), ("subclass", c[:4]), ("group", c.split("/")[0]), ("subgroup", c))}:
            places[place].append(app)
    found = {(r.level, r.code): r for r in jobs.classification_tree(spark, folder).collect()}
    assert found.keys() == places.keys() and places
    for place, held in places.items():
        row = found[place]
        assert (row.applications, row.granted, row.velocity) == (
            len(held), sum(a.category == "Granted" for a in held),
            sum(bool(a.filing_date) and a.filing_date > dt.date(2024, 12, 1) for a in held))
        owners = len({compared(a.owner) for a in held} - {"", "unassigned"})
        assert abs(row.owners_estimate - owners) <= max(1, owners / 20)


def test_forecast_follows_the_curves(spark, apps):
    folder, by_number = apps
    curves = defaultdict(list)
    for r in jobs.allowance_curves(spark, folder).collect():
        curves[r.cpc_class].append((r.days, r.pending_share))

    def share(cpc_class: str, days: int) -> float:
        return max([step for step in curves[cpc_class] if step[0] <= days], default=(0, 1.0))[1]
    want = {}
    for hit in jobs.search_company(spark, folder, 10**9).collect():
        app, doc = by_number[hit.app_number]
        if app.category != "Pending" or not app.filing_date or app.filing_date > AS_OF:
            continue
        if any(code == "NOA" and app.filing_date <= day <= AS_OF for code, day in events_of(doc)):
            continue
        starts = [re.sub(r"\s", "", code).upper()[:3] for code in app.codes]
        cpc_class = next((s for s in starts if re.fullmatch("[A-Z][0-9]{2}", s)), None)
        if cpc_class:
            age = (AS_OF - app.filing_date).days
            want[hit.target, hit.app_number] = (cpc_class, age, pytest.approx(1 - share(cpc_class, age + 365) / share(cpc_class, age)))
    got = {(r.target_company, r.app_number): (r.cpc_class, r.age_days, r.chance) for r in jobs.allowance_forecast(spark, folder).collect()}
    assert got == want and want
