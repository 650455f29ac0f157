"""Hand-worked cases for the rules: status categories, firm tokens, the
three owner resolvers, in-house relabelling, technology scores, portfolio
health and the client breakdown.  All records here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from patentlens.functions.status import category
from patentlens.functions.text import norm, title_case
from patentlens.operators.parties import party_fields, resolve_client, resolve_company
from patentlens.operators.records import owner_expr, parse_top
from patentlens.plans import analytics as A
from patentlens.sources.watchlists import firm_tokens


def test_status_categories(spark):
    cases = {
        "Patented Case": "Granted", "Notice of Allowance Mailed": "Granted", "patent issued": "Granted",
        "Abandoned -- Failure to Pay Issue Fee": "Abandoned", "Expressly Abandoned": "Abandoned",
        "Provisional Application Abandoned": "Provisional", "PCT Search Report Mailed": "PCT (Intl)",
        "International Application Allowed": "PCT (Intl)", "Non Final Action Mailed": "Pending",
        "Patent Expired": "Pending", None: "Pending",
        "Non-Provisional of Provisional Application Filed": "Provisional",
        "Issue Fee Payment Verified": "Pending", "  patented case  ": "Granted",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.c for r in df.select("s", category(F.col("s")).alias("c")).collect()}
    assert got == cases


def test_firm_tokens(spark):
    cases = {
        "Harrow Penrose & Galloway LLP": ["Harrow", "Penrose", "Galloway"],
        "The Quill Law Group": ["Quill"],
        "Birch, P.C.": ["Birch"],
        "Lawson and Pike": ["Lawson", "Pike"],
        "Lawson Law": ["Lawson"],
        "Acme Inc.": ["Acme"],
        "Acme Inc": ["Acme", "Inc"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r.name: r.t for r in df.select("name", firm_tokens(F.col("name")).alias("t")).collect()}
    assert got == cases


def test_title_case_and_norm(spark):
    df = spark.createDataFrame([("o'neil 10x ltd",), ("ACME-bio, inc.",), (None,)], "s string")
    rows = df.select(title_case(F.col("s")).alias("t"), norm(F.col("s")).alias("n")).collect()
    assert [r.t for r in rows] == ["O'Neil 10X Ltd", "Acme-Bio, Inc.", None]
    # The trailing full stop is a run of its own, so the padded form ends in two spaces.
    assert rows[1].n == " acme bio inc  "


# Owner resolvers on one made-up record each: (doc, owner, company, client).
RESOLVER_CASES = [
    ({}, "Unassigned", "Unknown", "Unknown"),
    ({"assigneeBag": [{"assigneeNameText": "Acme Bio Inc"}, {"assigneeNameText": "ACME"}]},
     "ACME BIO INC", "Acme", "Acme Bio Inc"),
    ({"applicantBag": [{"applicantNameText": "o'neil 10x ltd"}]}, "O'NEIL 10X LTD", "Unknown", "O'Neil 10X Ltd"),
    ({"assigneeBag": [{}], "applicantBag": [{"applicantNameText": "Zeta Corp"}]}, "UNASSIGNED", "Unknown",
     "Zeta Corp"),
    ({"assigneeBag": [{"assigneeNameText": "Zeta Corp", "assigneeCountry": "USA"}]}, "ZETA CORP", "Usa",
     "Zeta Corp"),
    ({"applicationMetaData": {"applicantBag": [{"x": {"organizationName": "Deep Labs"}}]}}, "Unassigned",
     "Deep Labs", "Deep Labs"),
    ({"partyBag": [{"orgName": "Zeta", "entityName": "Beta"}]}, "Unassigned", "Zeta", "Unknown"),
    ({"assigneeBag": [{"assigneeNameText": "Chip Works"}]}, "CHIP WORKS", "Chip Works", "Unknown"),
    ({"assigneeBag": [{"nameLineOneText": "Doe, Sam"}]}, "UNASSIGNED", "Doe, Sam", "Unknown"),
    ({"correspondenceAddressBag": [{"nameLineOneText": "Hale LLP / NY / ACME BIO"}]}, "Unassigned", "Unknown",
     "Acme Bio"),
    ({"correspondenceAddressBag": [{"nameLineOneText": "Acme / Hale LLP"}]}, "Unassigned", "Unknown", "Unknown"),
    ({"correspondenceAddressBag": [{"nameLineOneText": "Lawson and Pike"}]}, "Unassigned", "Lawson And Pike",
     "Unknown"),
    # Escaped quotes and a key that only looks like one inside a string value.
    ({"assigneeBag": [{"assigneeNameText": "Quote \"Q\" Labs", "note": "assigneeNameText: Fake Co"}]},
     "QUOTE \"Q\" LABS", "Quote \"Q\" Labs", "Quote \"Q\" Labs"),
]


@pytest.fixture(scope="module")
def resolver_records(spark):
    rows = [(str(i), json.dumps(doc)) for i, (doc, *_rest) in enumerate(RESOLVER_CASES)]
    return spark.createDataFrame(rows, "app_number string, doc string")


def test_owner_resolvers(resolver_records):
    df = resolver_records.withColumn("t", parse_top(F.col("doc"))).withColumn("owner", owner_expr(F.col("t")))
    got = {r.app_number: (r.owner, r.company, r.client)
           for r in resolve_client(resolve_company(df)).collect()}
    want = {str(i): tuple(case[1:]) for i, case in enumerate(RESOLVER_CASES)}
    assert got == want


def test_company_tiers(spark):
    docs = [
        {"assigneeBag": [{"assigneeNameText": "Longer Name Co"}], "applicationMetaData": {"x": {"orgName": "Md"}}},
        {"applicationMetaData": {"partyThing": {"applicantName": "Meta Holdings"}}},
        {"applicationMetaData": {"nameLineOneText": "Line Person"}},
        {"correspondenceAddressBag": [{"nameLineOneText": "Hale LLP"}, {"nameLineOneText": "Kay Doe"}]},
        {"applicationNumberText": "x"},
    ]
    df = spark.createDataFrame([(str(i), json.dumps(d)) for i, d in enumerate(docs)], "app_number string, doc string")
    got = {r.app_number: (r.company, r.tier) for r in resolve_company(df).collect()}
    assert got == {"0": ("Longer Name Co", 1), "1": ("Meta Holdings", 2), "2": ("Line Person", 2),
                   "3": ("Kay Doe", 3), "4": ("Unknown", 4)}


def test_party_fields_document_order(spark):
    doc = ('{"assigneeBag": [{"assigneeNameText": "A\\u00e9 \\"x\\"", "n": 12, "b": true, "z": null,'
           ' "inner": {"deep": "d"}, "arr": ["s1", {"k": "v"}]}], "applicantBag": null}')
    df = spark.createDataFrame([("1", doc)], "app_number string, doc string")
    rows = [(r.root, r.ordinal, r.key, r.value, r.is_string)
            for r in party_fields(df).orderBy("root", "ordinal").collect()]
    assert rows == [
        ("assigneeBag", 0, "assigneeNameText", 'Aé "x"', True),
        ("assigneeBag", 1, "n", "12", False),
        ("assigneeBag", 2, "b", "true", False),
        ("assigneeBag", 3, "z", None, False),
        ("assigneeBag", 4, "deep", "d", True),
        ("assigneeBag", 5, "k", "v", True),
    ]


def test_in_house_by_company(spark):
    rows = [("k", 0, "Acme Bio", "ACME Patent Dept"), ("k", 1, "Acme Bio", "Hale LLP"),
            ("k", 2, "Acme, Inc.", "Acme Patent Dept"), ("k", 3, "The Acme Company", "Sutherland LLP"),
            ("k", 4, "Valo Labs", "Avalon LLP"), ("k", 5, "3D Labs", "3D Patent Dept"),
            ("k", 6, "Unknown", "Unknown / Pro Se"), ("k", 7, "Acme Bio", None)]
    df = spark.createDataFrame(rows, "keyword string, pos int, company string, law_firm string") \
        .withColumn("lifecycle_category", F.lit("x")).withColumn("filing_date", F.lit(None).cast("date"))
    got = {r.pos: r.law_firm for r in A.in_house_by_company(df).collect()}
    assert got == {0: "IN-HOUSE COUNSEL", 1: "Hale LLP", 2: "IN-HOUSE COUNSEL", 3: "Sutherland LLP",
                   4: "IN-HOUSE COUNSEL", 5: "3D Patent Dept", 6: "Unknown / Pro Se", 7: None}


def test_technology_scores(spark, sf001):
    from patentlens.operators.technology import classify_technology, load_vocabulary, technology_scores
    vocab = load_vocabulary(spark.read.parquet(f"{sf001}/tech_terms.parquet"))
    titles = [("1", "Batteries and electrode coating"), ("2", "Point-of-care assay"), ("3", None),
              ("4", "Unknown"), ("5", "GENE EXPRESSION sequencing of genomes"), ("6", "General hingeless widget")]
    df = spark.createDataFrame(titles, "app_number string, title string")
    scores = {(r.app_number, r.category): r.score for r in technology_scores(df, vocab).collect()}
    assert scores[("1", "Energy & Materials")] == 3
    assert scores[("2", "Diagnostics & Imaging")] == 1
    assert scores[("5", "Genomics & Bioinformatics")] == 4
    assert all(v == 0 for (a, _), v in scores.items() if a in ("3", "4"))
    areas = {r.app_number: (r.tech_area, r.best_score) for r in classify_technology(df, vocab).collect()}
    assert areas["3"] == ("Other / General", 0)
    assert areas["6"] == ("Other / General", 0)
    assert areas["1"] == ("Energy & Materials", 3)


def test_portfolio_health(spark):
    rows = [("C", 0, dt.date(2025, 6, 1), "Pipeline (Active/Pending)", "Hale LLP", "Desk C"),
            ("C", 1, dt.date(2024, 4, 7), "Enforceable (Granted)", "Hale LLP", "Desk C"),
            ("C", 2, dt.date(2024, 4, 6), "Enforceable (Granted)", "Hale LLP", "Desk A"),
            ("C", 3, dt.date(2021, 1, 15), "Abandoned (Wastage)", "Hale LLP", "Desk B"),
            ("C", 4, None, "Provisional (Placeholder)", "Unknown / Pro Se", "")]
    df = spark.createDataFrame(rows, "target_company string, pos int, filing_date date, business_category string,"
                                     " law_firm string, attorney_notes string")
    h = A.portfolio_health(df, dt.date(2026, 4, 6)).collect()[0]
    assert (h.total, h.granted, h.pending, h.abandoned, h.velocity) == (5, 2, 1, 1, 2)
    assert h.allowance_rate == pytest.approx(200 / 3)
    counsel = {r.law_firm: (r.cases, r.pct, r.contacts, r.rank) for r in A.counsel_of_record(df).collect()}
    assert counsel == {"Hale LLP": (4, 80.0, "Desk C, Desk A", 1), "Unknown / Pro Se": (1, 20.0, "", 2)}
    timeline = {r.law_firm: (r.first_filed, r.last_filed, r.cases) for r in A.counsel_timeline(df).collect()}
    assert timeline["Hale LLP"] == (dt.date(2021, 1, 15), dt.date(2025, 6, 1), 4)
    assert timeline["Unknown / Pro Se"] == (None, None, 1)


def test_firm_client_breakdown(spark):
    clients = ["Acme"] * 12 + ["Beta"] * 6 + ["Cora", "Dyne"] + ["Unknown"] * 5
    rows = [("k", i, "Firm", 1, "x", None, c) for i, c in enumerate(clients)]
    rows += [("k", 100, "Lonely", 2, "x", None, "UNKNOWN")]
    df = spark.createDataFrame(rows, "keyword string, pos int, law_firm string, firm_rank int,"
                                     " lifecycle_category string, filing_date date, company string")
    got = sorted((r.law_firm, r.segment_no, r.segment, r["count"], r.offset, r.major)
                 for r in A.firm_client_breakdown(df).collect())
    assert got == [("Firm", 1, "Acme", 12, 0, True), ("Firm", 2, "Beta", 6, 12, True),
                   ("Firm", 3, "Cora", 1, 18, False), ("Firm", 4, "Others/Unknown", 6, 19, True),
                   ("Lonely", 1, "Others/Unknown", 1, 0, True)]


def test_name_components_follow_a_long_chain(spark):
    # Made-up records: record i names "Chain i" and "Chain i+1", so one
    # component spans 401 names and the graph's diameter is far larger than
    # any fixed number of propagation rounds.  Odd rows: a record with no
    # names, one with a blank name, one name written two ways, and a pair of
    # names apart from the chain.
    from patentlens.operators.components import party_name_components

    def doc(*names):
        return json.dumps({"applicationMetaData": {"applicantBag": [{"applicantNameText": n} for n in names]}})

    rows = [(i, doc(f"Chain {i:03d}", f"Chain {i + 1:03d}")) for i in range(400)]
    rows += [(1000, doc()), (1001, doc("   ")), (1002, doc("Solo Works, Inc.", "SOLO WORKS INC")),
             (1003, doc("Pair Alpha", "Pair Beta")), (1004, doc("pair beta"))]
    got = {r["name"]: (r["component"], r["size"], r["records"])
           for r in party_name_components(spark.createDataFrame(rows, "record_id long, doc string")).collect()}
    want = {f"chain {i:03d}": ("chain 000", 401, 1 if i in (0, 400) else 2) for i in range(401)}
    want["solo works inc"] = ("solo works inc", 1, 1)
    want["pair alpha"] = ("pair alpha", 2, 1)
    want["pair beta"] = ("pair alpha", 2, 2)
    assert got == want
