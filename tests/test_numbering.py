"""Numbering within groups and the change audit give the same results whether
a group is numbered by one window task or spread over many tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from patentlens.operators.numbering import number_within_groups, split_hot_groups
from patentlens.operators.quality import counsel_changes, status_changes


def _rows():
    # Made up for the test: one big group, a null group, ties broken by id.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        g = rng.choice(["big"] * 6 + ["a", "b", None])
        rows.append((g, rng.randint(0, 20), i))
    return rows


def _expected(rows):
    out = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members):
            out[r[2]] = pos
    return out


def test_split_finds_only_hot_groups(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id int")
    cold, hot = split_hot_groups(df, ["g"], hot_rows=100)
    assert hot is not None
    assert {r.g for r in hot.select("g").distinct().collect()} == {"big"}
    assert cold.count() + hot.count() == df.count()
    _, none = split_hot_groups(df, ["g"], hot_rows=10_000)
    assert none is None


def test_numbering_agrees_on_both_paths(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    expected = _expected(rows)
    for hot_rows in (10_000, 100, 0):
        got = {r.id: r.pos for r in number_within_groups(df, ["g"], order, hot_rows=hot_rows).collect()}
        assert got == expected, hot_rows


def test_status_changes_agree_on_both_paths(spark, sf001):
    records = spark.read.parquet(f"{sf001}/app_records.parquet")
    pages = spark.read.parquet(f"{sf001}/search_pages.parquet")
    window = sorted(status_changes(records, pages).collect())
    spread = sorted(status_changes(records, pages, hot_rows=1).collect())
    assert window and window == spread


def test_counsel_changes_agree_on_both_paths(spark, sf001):
    records = spark.read.parquet(f"{sf001}/app_records.parquet")
    pages = spark.read.parquet(f"{sf001}/search_pages.parquet")
    window = sorted(counsel_changes(records, pages).collect())
    spread = sorted(counsel_changes(records, pages, hot_rows=1).collect())
    assert window == spread


def _fetches():
    """Made-up wrapper records: application A moves between firms and back,
    B keeps its firm, C loses its correspondence bag (Unknown / Pro Se),
    D has a tie on arrival time broken by record id, and two records carry
    no application number."""
    import datetime as dt
    import json

    def doc(app, firm):
        d = {"applicationMetaData": {"applicationStatusDescriptionText": "Docketed New Case"}}
        if app is not None:
            d["applicationNumberText"] = app
        if firm is not None:
            d["correspondenceAddressBag"] = [{"nameLineOneText": firm}]
        return json.dumps(d)

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    fetches = [
        ("A", "Hale LLP", 0), ("A", "Hale LLP", 1), ("A", "Moss & Reed LLP", 2), ("A", "Hale LLP", 3),
        ("B", "Hale LLP", 0), ("B", "Hale LLP", 5),
        ("C", "Oak IP Group", 0), ("C", None, 4),
        ("D", "Moss & Reed LLP", 2), ("D", "Oak IP Group", 2),
        (None, "Hale LLP", 0), (None, "Oak IP Group", 1),
    ]
    records = [(i + 1, 1, i, t0 + dt.timedelta(days=d), doc(app, firm)) for i, (app, firm, d) in enumerate(fetches)]
    return fetches, records, t0


def test_counsel_changes_on_made_up_fetches(spark):
    import datetime as dt
    from itertools import groupby

    fetches, records, t0 = _fetches()
    recs = spark.createDataFrame(records, "record_id long, page_id long, pos int, received_at timestamp, doc string")
    pages = spark.createDataFrame(
        [(1, "company", "Acme", 0, "patentFileWrapperDataBag", "applications", 200, 12, t0)],
        "page_id long, kind string, target string, page_no int, envelope string, dataset string, "
        "status_code int, record_total long, fetched_at timestamp")

    rows = sorted(((app, d, i + 1, firm or "Unknown / Pro Se") for i, (app, firm, d) in enumerate(fetches)
                   if app is not None))
    expected = set()
    for app, grp in groupby(rows, key=lambda r: r[0]):
        seq = list(grp)
        firms = [r[3] for r in seq]
        if len(set(firms)) > 1:
            changes = sum(1 for a, b in zip(firms, firms[1:]) if a != b)
            expected.add((app, firms[0], t0 + dt.timedelta(days=seq[0][1]), firms[-1],
                          t0 + dt.timedelta(days=seq[-1][1]), changes))
    assert {r[0] for r in expected} == {"A", "C", "D"}
    for hot_rows in (1_000_000, 1):
        got = {(r.app_number, r.first_firm, r.first_at, r.last_firm, r.last_at, r.changes)
               for r in counsel_changes(recs, pages, hot_rows=hot_rows).collect()}
        norm = {(a, f, x.astimezone(dt.timezone.utc) if x.tzinfo else x.replace(tzinfo=dt.timezone.utc), g,
                 y.astimezone(dt.timezone.utc) if y.tzinfo else y.replace(tzinfo=dt.timezone.utc), n)
                for a, f, x, g, y, n in got}
        assert norm == expected, hot_rows
