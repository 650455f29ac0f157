"""Similar party names against all pairs, likely clients against a solved
matrix, and alerts after rejections against a walk through the records."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patentlens.operators.name_typos import similar_names
from patentlens.operators.records import WRAPPER
from patentlens.plans import jobs
from patentlens.plans.feed import Feed
from tests.test_signals import compared, events_of


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar_by_hand(records: dict[str, int]) -> set:
    names = sorted(records, key=len)
    found = set()
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if len(b) > len(a) + 2:
                break
            if len(set(a) ^ set(b)) <= 4 and distance(a, b) <= 2:
                name, variant = sorted((a, b), key=lambda n: (-records[n], n))
                found.add((name, variant, distance(a, b), records[name], records[variant]))
    return found


def test_made_up_names(spark):
    """Invented names of all lengths, with repeats inside, common endings and characters beyond the Latin ones."""
    random.seed(11)
    names = {"".join(random.choices("ab é𝒳", k=random.randrange(1, 5))).strip() for _ in range(60)}
    for base in ["acme widgets corporation", "abcabcabcabcabcabcabc", "a" * 30, "kappa ltd", "新しい会社 株式会社", "x" * 15, "first national widgets corporation",
                 " ".join(f"part{i}" for i in range(40))]:
        names.add(base)
        for _ in range(25):
            letters = list(base)
            for _ in range(random.randrange(1, 4)):
                at = random.randrange(len(letters))
                letters[at:at + random.randrange(2)] = random.choices("abz𝒳", k=random.randrange(2))
            names.add("".join(letters).strip())
    records = {name: random.randrange(1, 4) for name in names - {""}}
    found = similar_names(spark.createDataFrame(list(records.items()), "name string, records long")).collect()
    assert set(map(tuple, found)) == similar_by_hand(records) and len(found) == len(set(found))


def test_party_names_of_the_feed(spark, sf0001):
    records = {r.name: r.records for r in jobs.party_name_components(spark, sf0001).collect()}
    found = set(map(tuple, jobs.party_name_typos(spark, sf0001).collect()))
    assert found == similar_by_hand(records) and found


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_likely_clients_match_a_solved_matrix(spark, request, name):
    folder = request.getfixturevalue(name)
    links = defaultdict(int)
    for r in jobs.firm_client_pairs(spark, folder).collect():
        firm, client = compared(r.firm), compared(r.client)
        if firm not in ("", "unknown", "unknown pro se") and client not in ("", "unknown"):
            links["firm", firm, client] += r.applications
    nodes = sorted({("f", f) for _, f, _ in links} | {("c", c) for _, _, c in links})
    place = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (_, firm, client), count in links.items():
        f, c = place["f", firm], place["c", client]
        weights[f, c] = weights[c, f] = count
    walk = weights / weights.sum(1, keepdims=True)
    want = {}
    for r in Feed(spark, folder).targets.where("kind = 'firm'").collect():
        phrase = compared(r.target)
        home = np.array([weights[i].sum() if kind == "f" and phrase and f" {phrase} " in f" {node} " else 0.0
                         for i, (kind, node) in enumerate(nodes)])
        if home.any():
            share = np.linalg.solve(np.eye(len(nodes)) - 0.85 * walk.T, 0.15 * home / home.sum())
            served = weights[home > 0].sum(0) > 0
            want |= {(r.target, node): share[i] for i, (kind, node) in enumerate(nodes)
                     if kind == "c" and share[i] > 1e-14 and not served[i]}
    rows = jobs.likely_next_clients(spark, folder).collect()
    assert {(r.target_firm, r.client): pytest.approx(r.score, abs=1e-9) for r in rows} == want and want
    by_target = defaultdict(list)
    for r in rows:
        by_target[r.target_firm].append((r.rank, r.score))
    assert all([rank for rank, _ in sorted(found)] == list(range(1, len(found) + 1))
               and [s for _, s in sorted(found)] == sorted((s for _, s in found), reverse=True) for found in by_target.values())


def alerts_by_hand(folder: str) -> set:
    envelopes = {p["page_id"]: p["envelope"] for p in pq.read_table(f"{folder}/search_pages.parquet").to_pylist()}
    records, now = defaultdict(list), dt.datetime.min
    for r in pq.read_table(f"{folder}/app_records.parquet").to_pylist():
        at = r["received_at"].replace(tzinfo=None)
        now = max(now, at)
        try:
            doc = json.loads(r["doc"])
        except ValueError:
            continue
        if isinstance(doc, dict) and envelopes.get(r["page_id"]) == WRAPPER and doc.get("applicationNumberText") is not None:
            records[doc["applicationNumberText"]].append((at, events_of(doc)))
    found = set()
    for app, seen in records.items():
        for day in {day for _, events in seen for code, day in events if code in ("CTNF", "CTFR")}:
            first = min(at for at, events in seen if any(e == (code, day) for e in events for code in ("CTNF", "CTFR")))
            alert = max(dt.datetime.combine(day, dt.time()) + dt.timedelta(183), first)
            if alert <= now and not any(at <= alert and any(other > day for _, other in events) for at, events in seen):
                found.add((app, day, alert))
    return found


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_alerts_match_a_walk_through_the_records(spark, request, name):
    folder = request.getfixturevalue(name)
    found = [(r.app_number, r.rejected_on, r.alerted_at.replace(tzinfo=None)) for r in jobs.silent_after_rejection(spark, folder).collect()]
    assert set(found) == alerts_by_hand(folder) and found and len(found) == len(set(found))


def test_alerts_survive_a_restart(spark, sf0001, tmp_path):
    """The records arrive in two parts, the later ones first."""
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    records = spark.read.parquet(f"{sf0001}/app_records.parquet")
    middle = records.agg(F.expr("percentile(unix_micros(received_at), 0.5)")).first()[0]
    late = F.unix_micros("received_at") > middle
    spark.read.parquet(f"{sf0001}/search_pages.parquet").write.parquet(f"{feed}/search_pages.parquet")
    for part in (late, ~late):
        records.where(part).write.mode("append").parquet(f"{feed}/app_records.parquet")
        jobs.silent_after_rejection(spark, feed, work).count()
    whole = jobs.silent_after_rejection(spark, sf0001).collect()
    assert sorted(jobs.silent_after_rejection(spark, feed, work).collect()) == sorted(whole)
