"""The conversation trie, the ranked search and the prefix token counts against
plain-Python versions, on given and on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from patentlens.llm import conversation_trie as trie
from patentlens.llm import lexical_search, token_counts
from patentlens.llm.byte_pair import load_ranks, read_ranks
from patentlens.llm.common import KEY
from patentlens.llm.merges import Merges, Recent


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# --- conversation trie ------------------------------------------------------------------------------------------------


def nodes_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * words
            leaves[node[:depth]] += not children[node]
    return Counter((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
                    saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if ends[node] else None)
                   for node, convs in members.items())


def nodes_found(turns, conversations=None) -> Counter:
    nodes, ends = trie.conversation_trie(turns, conversations)
    return Counter(map(tuple, nodes.join(trie.id_digests(ends, "digest"), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "digest").collect()))


def test_given_conversations(spark, sf0001):
    turns = spark.read.parquet(os.path.join(sf0001, "conversations.parquet"))
    by_conv = defaultdict(list)
    for row in sorted(turns.collect(), key=lambda r: r.turn):
        by_conv[row.conv_id].append((row.role, row.text))
    assert nodes_found(turns) == nodes_by_hand(by_conv)


@pytest.mark.parametrize("block,many", [(1000, 10_000), (3, 1)])
def test_made_up_conversations(spark, monkeypatch, block, many):
    """Invented turns: shared beginnings, a long chain, one that many conversations repeat, nulls, no turns at all."""
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "MANY_CHILDREN", many)
    talk = [("user" if i % 2 else "assistant", f"turn {i % 7} of  it") for i in range(40)]
    conversations = {1: talk, 2: talk[:25], 3: talk[:25] + [("user", "else")], 4: [], 5: [("", "")], 6: [("", ""), ("user", "")]}
    conversations |= {n: talk[:3] + [("user", f"own {n % 9}")] * (n % 4) for n in range(10, 60)}
    rows = [(conv, n if n else None, role or None, text or None, "x", 1) for conv, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no conversation", "x", 1)],
                                  "conv_id long, turn int, role string, text string, key_a string, words int")
    ids = spark.createDataFrame([(conv,) for conv in [*conversations, 4, 5]], "conv_id long")
    assert nodes_found(turns, ids) == nodes_by_hand(conversations)


def test_no_conversations(spark):
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == ends.count() == trie.id_digests(ends, "digest").count() == 0


def test_subtree_totals_of_random_trees(spark):
    random.seed(5)
    parents = {0: None} | {n: random.choice([n - 1, n - 1, n - 1, random.randrange(n)]) for n in range(1, 400)}
    depth, totals = {}, Counter()
    for node, parent in parents.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
        at = node
        while at is not None:
            totals[at] += node
            at = parents[at]
    children = Counter(parents.values())
    tree = spark.createDataFrame([(n, p, depth[n], children[n], n) for n, p in parents.items()],
                                 "node long, parent long, depth int, children int, value long")
    assert {r.node: r.value for r in trie.subtree_totals(tree, ["value"]).collect()} == {n: totals[n] for n in parents}


# --- ranked search ----------------------------------------------------------------------------------------------------


def ranks_by_hand(queries, docs, k: int) -> set:
    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(id, Counter(terms(text))) for id, text in docs]
    held = Counter(term for _, counts in counted for term in counts)
    documents, length = sum(bool(counts) for _, counts in counted), sum(counts.total() for _, counts in counted)
    found = set()
    for query, text in queries:
        scores = []
        for id, counts in counted:
            norm = 50 + 50 * counts.total() * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + 20 * norm)) for term in set(terms(text)) if counts[term])
            if score > 0 and id is not None:
                scores.append((-score, id))
        found |= {(query, rank, id, -score) for rank, (score, id) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("cells,query_terms", [(6_000_000, 2_000_000), (1, 300)])
def test_search_finds_the_best_of_all_pairs(spark, sf0001, monkeypatch, cells, query_terms):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(lexical_search, "PIECE", 50)
    # Made-up texts: ties, nulls, no terms, a word that every text holds.
    texts = ["Alpha beta", "beta ALPHA", None, "", "... !", "é alpha-beta gamma1", "alpha " * 60] * 3
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text") \
        .unionByName(spark.createDataFrame([(10**9 + n, text) for n, text in enumerate(texts)] + [(None, "alpha")], "doc_id long, text string"))
    items = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).select("item_id", "text")
    made = spark.createDataFrame([(-1, "alpha"), (-1, "alpha"), (-2, "beta É gamma1"), (-3, None), (-4, "?"), (None, "nowhere beta")],
                                 f"item_id {items.schema['item_id'].dataType.simpleString()}, text string")
    items = items.unionByName(made)
    extra = {"id": F.lit("x"), "terms": F.lit(1), "score": F.lit(2), "query": F.lit(3)}
    found = lexical_search.best_documents(items.withColumns(extra), docs.withColumns(extra), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = found.collect()
    assert set(map(tuple, rows)) == ranks_by_hand(set(map(tuple, items.collect())), map(tuple, docs.collect()), 7)
    assert len(rows) == len(set(rows))


def test_search_of_empty_tables(spark):
    queries = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    assert lexical_search.best_documents(queries.limit(0), docs).count() == 0
    assert lexical_search.best_documents(queries, docs.limit(0)).count() == 0


# --- token counts -----------------------------------------------------------------------------------------------------


def test_pair_rules_follow_the_definition(model_path):
    random.seed(7)
    ranks = read_ranks(load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    for vocabulary in (ranks, token_counts.load_pieces(model_path)):
        merges, together = Merges(vocabulary), Counter()
        for _ in range(5000):
            word = random.choice(merges.tokens)
            word += random.choice([word[:0], random.choice(merges.tokens)])
            if len(word) < 2:
                continue
            cut = random.randrange(1, len(word))
            left, right = word[:cut], word[cut:]
            if left in vocabulary and right in vocabulary:
                number = merges.tokens.index(left), merges.tokens.index(right)
                assert merges.go_together(*number) == (merges.merge(left + right) == [left, right])
                together[merges.go_together(*number)] += 1
        assert min(together[True], together[False]) > 20


def test_recent_keeps_what_is_used():
    memory = Recent(3)
    for n in range(5):
        memory.keep(n, str(n))
    assert len(memory) <= 3 and memory.recall(0) == "0" and memory[0] == "0" and memory.recall(9) is None


@pytest.mark.parametrize("segment", [1_000_000, 7])
def test_every_prefix_has_the_count_of_the_library(model_path, monkeypatch, segment):
    monkeypatch.setattr(token_counts, "SEGMENT", segment)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    counter = token_counts.PrefixCounter(token_counts.load_pieces(model_path))
    random.seed(3)
    parts = ["a", "b", " ", "   ", "the", "ing", "\n", "\r\n", "é", "\x00", "☃", "𝒳", "中文", "1", "_", "²", "</s>", "▁", "....", "=", "🎉"]
    texts = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(400)] + [" " * 90, "a" * 200, "=" * 99 + " x"]
    for text in texts:
        steps = counter.steps(text)
        counts = [int(count) for _, block in token_counts.running_counts(steps) for count in block]
        assert counts == [len(library.encode(text[:end])) for end in range(1, len(text) + 1)]
        for budget in (0, 1, 5, 10**6):
            assert token_counts.longest_prefix(steps, budget) == max([n for n, count in enumerate(counts, 1) if count <= budget], default=0)


def test_counts_of_documents(spark, sf0001, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text") \
        .unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "x" * 300_000), (-3, "x" * 300_000)], "doc_id long, text string")) \
        .withColumn("n_tokens", F.lit("clash"))
    counted = token_counts.count_prefix_tokens(docs, token_counts.load_pieces(model_path), ["doc_id"])
    want = Counter((r.doc_id, len(library.encode(r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in counted.collect()) == want
    fitting = token_counts.fit_to_budget(counted, 100, ["doc_id", "n_tokens"]).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert all(len(library.encode((r.text or "")[:r.fitting_chars])) <= 100 for r in fitting)
    assert all(r.fitting_chars == len(r.text or "") for r in fitting if r.n_tokens <= 100)
    assert token_counts.count_prefix_tokens(docs.limit(0), {"a": 0.0}, ["doc_id"]).count() == 0
