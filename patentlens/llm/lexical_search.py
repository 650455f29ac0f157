"""The best documents for each of many queries, ranked by their shared words.

A document is a point with one coordinate a term: how much the term adds to
the score of a query that holds it, from the term's rarity, its count in the
document and the document's length.  A query adds up the coordinates of its
terms.

Two hierarchies make it possible to skip most pairs without missing a result.
Queries are grouped by their rarest terms and documents by their largest
coordinates; each node of the query tree holds the terms of all its queries,
and each node of the document tree the largest value of every coordinate.  The
maxima of a document node, added up over the terms of a query node, bound
every score between the two.  If that is below what the weakest of the node's
queries needs to change its list, the whole pair of nodes is done.  What is
left at the leaves is scored exactly.

Every task searches its documents against the broadcast queries, working
through them in blocks of bounded size; the lists of all tasks are merged by a
window that keeps the best of each query.  A set of queries too large for one
broadcast is searched in several rounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from patentlens.llm.common import cut, map_values

# Terms are runs of ASCII letters, read in lower case, digits and all characters beyond ASCII.
TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
                   for byte in range(256))
# Bytes of a text that are split into terms at the same time.
PIECE = 1_000_000
# Terms of all queries of one round: what is broadcast and held by every task.
QUERY_TERMS = 2_000_000
# Coordinates of the documents that are compared at the same time, 8 bytes each.
CELLS = 6_000_000
QUERY_LEAF, DOCUMENT_LEAF = 8, 16


def split_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    plain, begin = text.translate(TERM_BYTES), 0
    while begin < len(plain):
        end = plain.find(b" ", begin + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[begin:end].split()
        begin = end


def query_terms(queries: DataFrame, id: str, text: str) -> DataFrame:
    """(id, terms): the distinct terms of every distinct query."""
    def start():
        return lambda texts: (None, [[sorted({term.decode() for terms in split_terms(value or b"") for term in terms})
                                      for value in texts]])

    distinct = queries.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).distinct()
    return map_values(distinct, ["id"], F.col("text"), [T.StructField("terms", T.ArrayType(T.StringType()))], start)


def document_terms(docs: DataFrame, terms: list[str], id: str, text: str) -> DataFrame:
    """(id, length, terms, counts): the number of all terms of every document,
    and which of the given terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast({term.encode(): number for number, term in enumerate(terms)})

    def start():
        number = shared.value.get

        def compute(texts):
            lengths, found = [], []
            for text in texts:
                counts: Counter = Counter()
                length = 0
                for words in split_terms(text or b""):
                    length += len(words)
                    counts.update(map(number, words))
                counts.pop(None, None)
                lengths.append(length)
                found.append(counts)
            return None, [lengths, [list(counts) for counts in found], [list(counts.values()) for counts in found]]
        return compute

    fields = [T.StructField("length", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
              T.StructField("counts", T.ArrayType(T.LongType()))]
    return map_values(docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")),
                      ["id"], F.col("text"), fields, start)


class QueryTree:
    """Queries in an order that brings those with the same rare terms
    together, and the nodes above them: (first, end, terms of all, children)."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray):
        self.order = sorted(range(len(queries)), key=lambda i: sorted(zip(-weights[queries[i]], queries[i]))[:3])
        self.queries = [queries[i] for i in self.order]
        self.root = self.node(0, len(queries))

    def node(self, first: int, end: int) -> tuple:
        if end - first <= QUERY_LEAF:
            terms = np.unique(np.concatenate(self.queries[first:end]))
            holds = np.array([np.isin(terms, query) for query in self.queries[first:end]], dtype=np.float64)
            return first, end, terms, None, holds.T
        middle = (first + end) // 2
        children = self.node(first, middle), self.node(middle, end)
        return first, end, np.union1d(children[0][2], children[1][2]), children, None


class BestDocuments:
    """The ``k`` best documents of each query among those seen so far."""

    def __init__(self, tree: QueryTree, k: int):
        self.tree, self.k = tree, k
        self.needed = np.ones(len(tree.queries), dtype=np.int64)  # the least score that can change a list
        self.lists = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in tree.queries]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.lists[query][0], ids), np.append(self.lists[query][1], scores)
        best = np.lexsort((ids, -scores))[:self.k]
        self.lists[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.needed[query] = scores[best[-1]]

    def search(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Take in documents; neighbours in ``points`` should be alike."""
        levels = [np.maximum.reduceat(points, np.arange(0, len(points), DOCUMENT_LEAF), axis=0)]
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2), axis=0))
        pairs = [(self.tree.root, len(levels) - 1, 0)]
        while pairs:
            node, level, place = pairs.pop()
            first, end, terms, children, holds = node
            if levels[level][place][terms].sum() < self.needed[first:end].min():
                continue
            if level:
                below = range(2 * place, min(2 * place + 2, len(levels[level - 1])))
                pairs += [(child, level - 1, at) for at in below for child in (children or [node])]
            elif children:
                pairs += [(child, 0, place) for child in children]
            else:
                block = slice(place * DOCUMENT_LEAF, (place + 1) * DOCUMENT_LEAF)
                # Whole numbers below 2**53, so the products are exact.
                scores = (points[block][:, terms] @ holds).astype(np.int64)
                for query in range(first, end):
                    good = scores[:, query - first] >= self.needed[query]
                    if good.any():
                        self.add(query, ids[block][good], scores[good, query - first])


def document_points(batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, points) of a batch of :func:`document_terms`, ordered by the
    largest coordinate: what each term of a document adds to a score."""
    ids, lengths = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "length"))
    terms, counts = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("terms", "counts"))
    rows = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
    norms = 50 + 50 * lengths * documents // length
    values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norms[rows]))
    largest = np.zeros(len(ids), np.int64)
    by_value = np.argsort(values, kind="stable")
    largest[rows[by_value]] = terms[by_value]
    order = np.argsort(largest, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    points = np.zeros((len(ids), len(weights)))
    points[place[rows], terms] = values
    return ids[order], points


def best_documents(queries: DataFrame, docs: DataFrame, k: int = 50, query_id: str = "item_id", query_text: str = "text",
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """(query id, rank, id, score): the ``k`` highest-scoring documents of each
    query, best first; equal scores by ascending id.  Only scores above 0 count.

    The score is a whole-number form of BM25 with k1 = 1 and b = 0.5.  Rows
    that repeat a query's id and text are one query.  A query without terms has
    no results, and null texts have no terms.  Documents without an id count in
    the statistics of the corpus but are not listed; repeated documents are
    listed each."""
    spark = docs.sparkSession
    asked = cut(query_terms(queries, query_id, query_text).where(F.size("terms") > 0))
    rounds = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / QUERY_TERMS)
    number = F.pmod(F.xxhash64("id", "terms"), F.lit(max(rounds, 1)))
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField(query_id, asked.schema["id"].dataType),
                           T.StructField(id, T.LongType()), T.StructField("score", T.LongType())])
    best = Window.partitionBy("query").orderBy(F.desc("score"), id)
    results = [spark.createDataFrame([], schema).withColumn("rank", F.lit(0))]
    for part in range(rounds):
        # At most about QUERY_TERMS terms.
        found = search(asked.where(number == part).collect(), docs, k, id, text, schema)
        results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    merged = results[0]
    for result in results[1:]:
        merged = merged.unionByName(result)
    return merged.select(query_id, F.col("rank").cast("int").alias("rank"), id, "score")


def search(queries: list[T.Row], docs: DataFrame, k: int, id: str, text: str, schema: T.StructType) -> DataFrame:
    """The best documents of each query within each task."""
    terms = sorted({term for query in queries for term in query.terms})
    points = cut(document_terms(docs, terms, id, text))
    documents, length = points.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    holders = np.zeros(len(terms), np.int64)
    for row in points.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
    numbers = {term: number for number, term in enumerate(terms)}
    shared = docs.sparkSession.sparkContext.broadcast(
        ([query.id for query in queries], [np.array([numbers[term] for term in query.terms]) for query in queries], weights))
    types = [to_arrow_type(field.dataType) for field in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, weights = shared.value
        tree = QueryTree(asked, weights)
        best = BestDocuments(tree, k)
        rows = max(DOCUMENT_LEAF, CELLS // len(weights))
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                best.search(*document_points(batch.slice(first, rows), weights, documents, length))
        for place, query in enumerate(tree.order):
            found, scores = best.lists[place]
            columns = [[query] * len(found), [ids[query]] * len(found), found, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, types, strict=True)], names=schema.names)

    # Each task gives k rows a query, so their number follows the cluster's size, not the corpus's.
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    return points.where(F.col("id").isNotNull() & (F.size("terms") > 0)).coalesce(tasks).mapInArrow(run, schema)
