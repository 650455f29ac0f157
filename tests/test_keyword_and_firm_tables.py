"""The keyword and firm tables, and every ranking made from them, against
plain-Python versions that start from the received documents."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from patentlens.plans import jobs
from patentlens.plans.feed import Feed
from tests.compare import diff, normalised_rows

COMPANY_KEYS = ["applicant", "assignee", "entityname", "namelineonetext", "organizationname", "orgname"]
COMPANY_LAWYERS = [" LLP", " L.L.P", " L L P", " PC", " P.C.", " P C", " ESQ", " ATTORNEY", " LAW FIRM", " LAW GROUP",
                   " LAW OFFICE", " LEGAL", " ADVOCATE", " BARRISTER", " SOLICITOR"]
CLIENT_KEYS = ["applicantname", "applicantnametext", "assigneeentityname", "assigneename", "assigneenametext",
               "assigneeorganizationname", "organizationname", "organizationnamestandardized"]
CLIENT_LAWYERS = ["LLP", "L.L.P", "ATTORNEY", "LAW FIRM", "LAW GROUP", "P.C.", "P.A", "COUNSEL", "IP ", " ESQ"]
ORGANISATIONS = ["INC", "LLC", "LTD", "CORP", "UNIVERSITY", "INSTITUTE", "GMBH", "AG", "S.A.", "CO.", "PHARMA",
                 "THERAPEUTICS", "BIOSCIENCES", "TECHNOLOGIES", "BOARD OF", "TRUSTEES", "MEDICAL", "SYSTEMS"]
LONG = {"Provisional": "Provisional (Placeholder)", "PCT (Intl)": "PCT (Intl. Placeholder)",
        "Granted": "Enforceable (Granted)", "Abandoned": "Abandoned (Wastage)", "Pending": "Pipeline (Active/Pending)"}


class Number(str):
    """A JSON number or boolean as written."""


def members(node):
    """(key, value) of every scalar object member at any depth, in order."""
    if isinstance(node, list):
        for item in node:
            yield from members(item)
    elif isinstance(node, dict):
        for key, value in node.items():
            if isinstance(value, (list, dict)):
                yield from members(value)
            elif isinstance(value, bool):
                yield key, Number(json.dumps(value))
            elif value is not None:
                yield key, value


def any_in(text, parts):
    return any(p in text for p in parts)


def title_case(text):
    return re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), text)


def metadata(doc):
    md = doc.get("applicationMetaData")
    return md if isinstance(md, dict) else {}


def company(doc):
    md = metadata(doc)

    def names(node, fits):
        stripped = [v.strip() for k, v in members(node) if fits(k.lower())]
        return [v for v in stripped if len(v) > 2 and not any_in(v.upper(), COMPANY_LAWYERS)]
    for node in ([doc.get("assigneeBag"), doc.get("partyBag"), md.get("assigneeBag"), md.get("partyBag")], md):
        found = names(node, lambda k: any_in(k, COMPANY_KEYS))
        if found:
            return title_case(min(found, key=len))
    lines = names(md, "namelineonetext".__eq__) or names(doc, "namelineonetext".__eq__)
    return title_case(lines[0]) if lines else "Unknown"


def client(doc):
    md, entries = metadata(doc), doc.get("correspondenceAddressBag") or [{}]
    line = (entries[0] or {}).get("nameLineOneText") if isinstance(entries, list) else None
    tail = (line or "").rsplit("/", 1)[-1].strip()
    if "/" in (line or "") and len(tail) > 2 and not any_in(tail.upper(), CLIENT_LAWYERS):
        return title_case(tail)
    bags = [doc.get("assigneeBag"), doc.get("applicantBag"), md.get("assigneeBag"), md.get("applicantBag")]
    names = [v.strip() for k, v in members(bags) if not isinstance(v, Number)
             and (k.lower() in CLIENT_KEYS or k.lower() == "namelineonetext" and not re.search("[,;]", v))]
    names = [v for v in names if len(v) > 2 and not any_in(v.upper(), CLIENT_LAWYERS)]
    return title_case(min(names, key=lambda v: (-len(v) - 500 * any_in(v.upper(), ORGANISATIONS), v))) \
        if names else "Unknown"


def in_house(owner, firm):
    word = re.sub("[,.]", "", (owner.upper().split() or [""])[0])
    plain = owner.upper().strip() in ("", "UNKNOWN") or len(word) <= 2 or word in (
        "THE", "A", "AN", "UNIVERSITY", "BOARD", "TRUSTEES", "REGENTS", "INSTITUTE")
    return firm if plain or word not in firm.upper() else "IN-HOUSE COUNSEL"


def top(rows, k, left_out):
    """{group: [(name, count), ...]} of the k most frequent names per group."""
    counts = defaultdict(Counter)
    for group, name in rows:
        if name.upper() not in left_out:
            counts[group][name] += 1
    return {g: sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k] for g, c in counts.items()}


def ranked(tops):
    return [(g, i, name, n) for g, names in tops.items() for i, (name, n) in enumerate(names, 1)]


def check(df, want):
    got = df.collect()
    assert want and normalised_rows(got) == normalised_rows(want), diff(got, want)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed(spark, request):
    return Feed(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def records(feed):
    return {r.record_id: (r, json.loads(r.doc, parse_int=Number, parse_float=Number)) for r in feed.corpus.collect()}


@pytest.fixture(scope="module")
def keyword_rows(feed, records):
    rows = []
    for hit in feed.hits(["keyword"]).collect():
        r, doc = records[hit.record_id]
        firm = r.firm if r.firm == "Unknown / Pro Se" else title_case(r.firm)
        rows.append((hit.target, hit.pos, hit.description or "Unknown", company(doc), r.app_number, r.filing_date,
                     r.raw_status or "Unknown", firm, r.notes, r.title or "Unknown", LONG[r.category]))
    return rows


def test_keyword_table(spark, feed, keyword_rows):
    check(jobs.keyword_landscape(spark, feed.folder), keyword_rows)


def test_keyword_rankings(spark, feed, keyword_rows):
    unknown = ("UNKNOWN", "NONE")
    companies = top([(r[0], r[3]) for r in keyword_rows], 5, unknown)
    check(jobs.top_companies_keyword(spark, feed.folder), ranked(companies))

    cases = [(*r, in_house(r[3], r[7])) for r in keyword_rows]
    firms = top([(r[0], r[-1]) for r in cases], 5, (*unknown, "IN-HOUSE COUNSEL", "UNKNOWN / PRO SE"))
    check(jobs.top_external_firms(spark, feed.folder), ranked(firms))
    rank = {(keyword, firm): i for keyword, i, firm, _ in ranked(firms)}
    kept = [r for r in cases if (r[0], r[-1]) in rank]
    check(jobs.top_firm_cases(spark, feed.folder), [(r[0], r[1], r[-1], rank[r[0], r[-1]], r[10], r[5]) for r in kept])

    status = Counter((r[0], r[-1], r[10]) for r in kept)
    matrix = [(*key, i, *[status[(*key, label)] for label in LONG.values()]) for key, i in rank.items()]
    check(jobs.firm_status_matrix(spark, feed.folder), matrix)

    panels = jobs.dashboard_keyword(spark, feed.folder)
    short = [(k, "top_companies", i, c if len(c) <= 25 else c[:25] + "...", "count", n)
             for k, i, c, n in ranked(companies)]
    check(panels.where("panel = 'top_companies'"), short)
    series = ["provisional", "pct", "granted", "abandoned", "pending"]
    check(panels.where("panel = 'firm_status'"),
          [(m[0], "firm_status", m[2], m[1], s, n) for m in matrix for s, n in zip(series, m[3:], strict=True)])


def test_firm_table_and_clients(spark, feed, records):
    areas = {r.app_number: r.tech_area for r in jobs.classify_technology(spark, feed.folder).collect()}
    rows = []
    for hit in feed.hits(["firm"]).collect():
        r, doc = records[hit.record_id]
        rows.append((hit.target, hit.pos, r.app_number, r.filing_date, r.raw_status or "Unknown", r.category,
                     r.title or "Unknown", areas[r.app_number], client(doc)))
    check(jobs.firm_profile(spark, feed.folder), rows)
    clients = ranked(top([(r[0], r[-1]) for r in rows], 7, ("UNKNOWN", "NONE")))
    check(jobs.top_clients_firm(spark, feed.folder), clients)
    check(jobs.dashboard_firm(spark, feed.folder).where("panel = 'top_clients'"),
          [(f, "top_clients", i, c, "count", n) for f, i, c, n in clients])


def test_owner_rules_side_by_side(spark, feed, records):
    rows = [(r.app_number, r.owner, company(doc), client(doc)) for r, doc in records.values()]
    check(jobs.owner_resolution_compare(spark, feed.folder),
          [(*r, len({name.strip().upper() for name in r[1:]}) == 1) for r in rows])
    pairs = defaultdict(list)
    for r, doc in records.values():
        pairs[r.firm, client(doc)].append(r.filing_date)
    check(jobs.firm_client_pairs(spark, feed.folder),
          [(*pair, len(d), min(filter(None, d), default=None), max(filter(None, d), default=None))
           for pair, d in pairs.items()])
