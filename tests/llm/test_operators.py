"""The document operators against plain-Python versions, on the sf0.001
documents and on made-up rows: nulls, empty and repetitive texts, copies."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patentlens.llm import near_duplicates, repeated_passages
from patentlens.llm.byte_pair import SPLIT, decode_ids, encode_texts, load_ranks, read_ranks
from patentlens.llm.fingerprints import fingerprint, fingerprint_texts, likeness
from patentlens.llm.jobs import document_languages, held_out
from patentlens.llm.licences import NOTICES, licence_labels
from patentlens.llm.mixture import mix_sources
from patentlens.llm.personal_data import outside_matches, personal_data
from patentlens.llm.quality import keep_sound_documents, quality_verdicts
from patentlens.llm.repeated_lines import drop_repeated_lines

LONG = " ".join(f"word{i}" for i in range(120))
# Made-up texts; the numbers and addresses in them are invented too.
ODD = ["", None, " \n\t", "a" * 1000, "ab" * 400, LONG, LONG, LONG.replace("word60", "x"), "one two", "One  TWO",
       "x@y.z_foo@b.cc a@b.c.d-e.", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 +1 (582) 555-0100",
       "é🎉 a@b.co\n+49 30 123456789", "Released under the MIT License.\nreleased under the mit license"]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    """The documents, the made-up rows and one repeated row, with extra
    columns named like those that the operators make."""
    made = spark.createDataFrame([(10**9 + i, text) for i, text in enumerate([*ODD])], "doc_id long, text string")
    made = made.unionByName(made.where("doc_id = 1000000005")).select("*", F.lit(None).cast("string").alias("lang"),
                                                                       F.lit("made").alias("source"))
    real = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text", "lang", "source")
    return real.unionByName(made).withColumns({"score": F.lit(1), "size": F.lit("s"), "rate": F.lit(2), "kept": F.lit(3)}).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def test_repeated_passages(docs, texts, monkeypatch):
    length = 200
    counts = Counter(text[i:i + length] for text in (t.encode() for _, t in texts) for i in range(len(text) - length + 1))
    expected = Counter()
    for doc_id, text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)),
                 bytes(c for c, g in zip(data, gone) if not g)] += 1
    for hot, bucket in ((10**6, 10**6), (3, 2000)):  # sorted runs alone, then mostly window hashes
        monkeypatch.setattr(repeated_passages, "HOT_PLACES", hot)
        monkeypatch.setattr(repeated_passages, "BUCKET_SUFFIXES", bucket)
        found = repeated_passages.drop_repeated_passages(docs)
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == expected


def test_merge_runs_gives_the_sorted_order():
    runs = [sorted([b"abc", b"abd", b"b"]), [], sorted([b"ab", b"abc", b"abcd", b"z"]), [b"aaa"]]
    coded = []
    for run in runs:
        before = [b"", *run]
        coded.append([(repeated_passages.common_prefix(a, b, 0), b) for a, b in zip(before, run)])
    merged = list(repeated_passages.merge_runs([iter(run) for run in coded]))
    left = [iter(run) for run in runs]
    order = [next(left[run]) for run, _ in merged]
    assert order == sorted(sum(runs, []))
    assert [shared for _, shared in merged] == [len(os.path.commonprefix(pair)) for pair in zip([b"", *order], order)]


def test_personal_data(docs, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    def spans(text):
        found = sorted((m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text) if valid(kind, m.group()))
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)
    assert Counter((r.doc_id, r.base_spans) for r in personal_data(docs).collect()) == Counter((i, spans(t)) for i, t in texts)


def test_contexts_find_numbers_that_no_pattern_knows(spark):
    # Invented telephone numbers; the last one lacks the plus sign that the pattern needs.
    rows = [(i, f"line {i} please call +1 582 555 01{i:02d} now") for i in range(30)] + [(99, "so please call 582-555-0199 today")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99].base_spans == "" and found[99].spans == "phone:15:27"
    assert found[3].spans == found[3].base_spans != ""


@pytest.mark.parametrize("number", ["582 555 0199", "(582) 555-0199", "582 (555) 0199", "582 - 555 - 0199"])
def test_contexts_find_whole_numbers(spark, number):
    # Invented telephone numbers.
    rows = [(i, f"line {i} please call +1 582 555 01{i:02d} now") for i in range(30)] + [(99, f"so please call {number}. 7 days a week")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    begin = 15 + number.startswith("(")
    assert found[99].spans == f"phone:{begin}:{15 + len(number)}"


def test_found_numbers_prove_further_contexts(spark):
    # Invented telephone numbers: "phone:" follows a different word each time, and only numbers found behind it
    # stand behind "reach us".
    texts = [f"word{chr(97 + i)} phone: +1 582 555 01{i:02d}" for i in range(20)]
    texts += [f"other{chr(97 + i)} phone: 582 555 02{i:02d}" for i in range(6)]
    texts += [f"do reach us 582 555 02{i:02d}" for i in range(6)] + ["do reach us 582 555 0300"]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[20].spans == "phone:14:26"
    assert found[32].base_spans == "" and found[32].spans == "phone:12:24"


@pytest.mark.parametrize("tile", [10**6, 2000])
def test_near_duplicates(docs, texts, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    sets, holders = {}, defaultdict(set)
    for doc_id, text in texts:
        words = text.encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].add(doc_id)
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b, shared in Counter(b for shingle in sets[a] for b in holders[shingle]).items():
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if g == high else g for doc_id, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, words=4, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert len(found) == len(texts)


def test_links_among_sets_of_all_sizes():
    """Short and long sets in one tile, against all pairs."""
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 1 << 62, size, dtype=np.uint64)) for size in [1, 1, 2, 3, 5, 9, 20, 33, 70, 400, 3000] for _ in range(4)]
    sets += [np.unique(np.append(held[len(held) // 12:], draw.integers(0, 1 << 62, extra, dtype=np.uint64))) for held in sets for extra in (0, 1, 5)]
    links = near_duplicates.linked_pairs([str(i).encode() for i in range(len(sets))], sets, 80)

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if old == label[b] else old for old in label]
        return {frozenset(i for i, held in enumerate(label) if held == name) for name in label}

    def similar(a, b):
        both = len(np.intersect1d(sets[a], sets[b]))
        return 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)
    assert all(similar(int(a), int(b)) for a, b in links)
    assert groups((int(a), int(b)) for a, b in links) == groups(pair for pair in combinations(range(len(sets)), 2) if similar(*pair))


def test_many_short_texts_that_are_hardly_alike():
    """A tile full of sets that no pair links is compared in seconds."""
    draw = np.random.default_rng(6)
    sets = [np.unique(draw.integers(0, 60, 21, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(8000)]
    begin = time.monotonic()
    near_duplicates.linked_pairs([str(i).encode() for i in range(len(sets))], sets, 95)
    assert time.monotonic() - begin < 30


def test_tasks_remember_few_word_hashes():
    hashes = near_duplicates.WordHashes()
    first = hashes[b"0"]
    assert max(len(hashes) for i in range(250_000) if hashes[b"%d" % i]) <= 100_001
    assert hashes[b"0"] == first


def test_one_row_of_each_near_duplicate_group_stays(spark):
    near, other, third = LONG.replace("word60", "x"), LONG.replace("word", "other"), LONG.replace("word", "third")
    rows = [(1, LONG), (1, LONG), (2, near), (2, other), (None, LONG), (None, third), (None, third), (3, ""), (3, "")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert left.columns == ["doc_id", "text"]
    assert Counter(map(tuple, left.collect())) == Counter([(1, LONG), (2, other), (None, third), (3, ""), (3, "")])


def test_tokens_equal_those_of_tiktoken(docs, texts):
    import tiktoken
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
    rows = decode_ids(encode_texts(docs, ranks, ["doc_id"]), ranks, ["doc_id", "ids"]).collect()
    assert Counter((r.doc_id, tuple(memoryview(bytes(r.ids)).cast("I")), bytes(r.decoded)) for r in rows) == \
        Counter((i, tuple(reference.encode_ordinary(t)), t.encode()) for i, t in texts)


def test_pipeline_tokens_decode_to_the_text(spark, docs, texts):
    rows = corpus_pipeline.tokens(spark, docs, "").collect()
    assert Counter((r.doc_id, r.decoded_sha256) for r in rows) == Counter((i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)
    assert all(len(r.ids) % 4 == 0 for r in rows)


def test_quality_counts_and_verdicts(docs, texts):
    def counts(text):
        words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if repeated[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
                len(words) < 50 or 100 * len(covered) > 50 * len(words))
    found = quality_verdicts(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in found) == Counter((i, *counts(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in found)
    sound = keep_sound_documents(docs)
    assert sound.columns == docs.columns and sound.count() == sum(r.kept for r in found)


def test_licences(docs, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

    def places(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                ",".join(sorted({label for _, label in found})))
    found = licence_labels(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == \
        Counter((i, *places(t)) for i, t in texts)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_each_notice_gives_its_own_label(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as"
           " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    names = {"GNU General Public License": "gpl", "General Public License": "gpl", "GNU Lesser General Public License": "lgpl",
             "GNU Library General Public License": "lgpl", "GNU Affero General Public License": "agpl"}
    rows = [(form.format(name), label) for form in (gnu, "This work is licensed under the {}, version 3.") for name, label in names.items()]
    # The short code of every such licence holds the phrase "cc by".
    rows += [(notice, ",".join(sorted({"cc-by", label})) if " cc by" in notice else label) for label, _, notice in NOTICES]
    commons = "This work is licensed under a Creative Commons Attribution{} License."
    rows += [(commons.format("-ShareAlike 4.0 International"), "cc-by-sa"), (commons.format(" 3.0 Unported"), "cc-by"),
             (commons.format("-NonCommercial-NoDerivs 3.0 Unported"), "cc-by-nc-nd"), (commons.format("-NonCommercial 2.5 Generic"), "cc-by-nc")]
    found = licence_labels(spark.createDataFrame(rows, "text string, label string"), id="text").collect()
    assert {r.text: r.labels for r in found} == dict(rows)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("lang = lang_pred").count()
    assert right >= 0.97 * docs.where(held_out()).count() > 0


def test_repeated_lines(spark):
    line = "this line has six words here"
    rows = [(1, f"first\n{line}\nshort"), (2, f"  {line}\n\nother words stand in this one\nshort"), (3, line), (4, None), (5, "")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="n").collect()
    assert {r.doc_id: (r.text, r.n) for r in found} == {
        1: (rows[0][1], 0), 2: ("\nother words stand in this one", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_short_repeated_lines(spark):
    rows = [(1, "All rights reserved.\none\n{\n版权所有，保留一切权利。\n}"), (2, "two\nAll rights reserved.\n{\nthree"),
            (3, "版权所有，保留一切权利。\nfour\n}\nfour"), (4, "a b c\n{\nd e f"), (5, "five\na b c\n{\nd e f\n{")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="n").collect()
    assert {r.doc_id: (r.text, r.n) for r in found} == {
        1: (rows[0][1], 0), 2: ("two\n{\nthree", 1), 3: ("four\n}", 2), 4: (rows[3][1], 0), 5: ("five\n{", 3)}


def test_repeated_lines_of_all_documents(docs, texts):
    """Each line with a letter or digit goes where it stood before; lines of signs only with a run of five words."""
    seen, runs, want = set(), set(), Counter()
    for _, text in sorted(set(texts)):
        lines = text.split("\n")
        full = [n for n, line in enumerate(lines) if line.encode().strip()]
        gone = set()
        for at, n in enumerate(full):
            line = lines[n].encode().strip()
            if any(map(str.isalnum, line.decode())):
                gone |= {n} if line in seen else set()
                seen.add(line)
            end, words = at, 0
            while end < len(full) and words < 5:
                words += len(lines[full[end]].encode().split())
                end += 1
            run = tuple(lines[m].encode().strip() for m in full[at:end])
            if words >= 5:
                gone |= set(range(n, full[end - 1] + 1)) if run in runs else set()
                runs.add(run)
        want["\n".join(line for n, line in enumerate(lines) if n not in gone)] += texts.count((_, text))
    clashing = docs.withColumns({"runs": F.lit(1), "key_a": F.lit("a"), "doc": F.lit(2), "left": F.lit(3), "id": F.lit(4)})
    found = drop_repeated_lines(clashing)
    assert found.columns == clashing.columns
    assert Counter(r.text or "" for r in found.collect()) == want
    assert near_duplicates.drop_near_duplicates(clashing).columns == clashing.columns


def test_mentions_outside_of_matches(spark):
    random.seed(2)
    rows = [(doc, 0, doc % 7, start, start + random.randrange(1, 9)) for doc in range(40) for start in random.sample(range(60), 9)]
    mentions = spark.createDataFrame([(a, b, "other" if random.random() < 0.5 else "email", s, e) for a, b, _, s, e in rows],
                                     "key_a long, key_b long, kind string, start int, end int")
    held = mentions.collect()
    want = {m for m in held if m.kind == "other" and not any(
        o.kind == "email" and o.key_a == m.key_a and o.start < m.end and o.end > m.start for o in held)}
    assert set(outside_matches(mentions, F.col("kind") == "other", F.col("kind") == "email").collect()) == want


def test_many_addresses_in_one_text(spark):
    # Made-up addresses and words; with a cost per pair this would not end in time.
    text = " ".join(f"user{i}@example.org w{i}x" for i in range(20_000))
    began = time.monotonic()
    [found] = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert found.n_email == 20_000 and time.monotonic() - began < 90


def test_mixture_reaches_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                    F.when(F.col("id") < 5000, "large").when(F.col("id") < 5990, "small").alias("source"))
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, copy="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(count - 2000) < 250 for count in counts.values()) and len(counts) == 3
    assert mixed.exceptAll(mix_sources(docs, weights, copy="copy")).count() == 0
    assert [r.doc_id for r in mixed.limit(50).collect()] != sorted(r.doc_id for r in mixed.limit(50).collect())


def test_fingerprints(docs):
    rows = fingerprint_texts(docs, ["doc_id"], {"text": "print"}, {"same": ("text", "text")}).collect()
    assert all(r.same == 1 for r in rows)
    half = fingerprint((LONG + " " + LONG[::-1]).encode())
    assert 0.4 < likeness(fingerprint(LONG.encode()), half) < 0.95
    assert likeness(fingerprint(LONG.encode()), fingerprint(LONG[::-1].encode())) == 0


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert repeated_passages.drop_repeated_passages(empty).count() == personal_data(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == quality_verdicts(empty).count() == 0
    assert licence_labels(empty).count() == drop_repeated_lines(empty).count() == 0
    assert mix_sources(empty, docs.limit(0).selectExpr("source", "1.0D as weight")).count() == 0
