"""Document fingerprints from closed syncmers.

A k-mer of bytes is a closed syncmer if the smallest of the shorter strings
inside it, by hash, is its first or its last one.  That depends on the k-mer
alone and not on what stands around it, so a passage has the same anchors in
every document.  A fingerprint holds the anchors with the smallest hashes and
their places.  Two fingerprints are alike by the share of anchors that both
texts have in the same order.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import map_values

INNER = 8  # bytes of the strings compared inside a k-mer
OUTER = 24  # bytes of a k-mer
ANCHORS = 96
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(codes: np.ndarray) -> np.ndarray:
    mixed = codes * MULTIPLIER
    return (mixed ^ mixed >> np.uint64(29)) * MULTIPLIER


def syncmers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the text's closed syncmers."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):  # to the numbers that 2, 4 and 8 bytes spell
        data = data[:-width] | data[width:] << np.uint64(8 * width)
    inner = _mix(data)
    inside = OUTER - INNER
    lowest = inner
    for width in (1, 2, 4, 8):
        lowest = np.minimum(lowest[:-width], lowest[width:])
    lowest = np.minimum(lowest[:-1], lowest[1:])  # of inside + 1 strings
    places = np.flatnonzero((inner[:-inside] == lowest) | (inner[inside:] == lowest))
    return _mix(_mix(data[places]) + _mix(data[places + 8] + MULTIPLIER) + data[places + 16]), places


def fingerprint(text: bytes) -> np.ndarray:
    """(hash, place) rows of the anchors with the smallest hashes; a text
    without a syncmer is its own anchor, and an empty one has none."""
    if not text:
        return np.zeros((0, 2), np.uint32)
    hashes, places = syncmers(text) if len(text) >= OUTER else ([], [])
    if not len(hashes):
        whole = np.frombuffer(text.ljust(-len(text) % 8 + len(text), b"\0"), np.uint64)
        hashes, places = np.bitwise_xor.reduce(_mix(whole + np.arange(len(whole), dtype=np.uint64)), keepdims=True), np.zeros(1, int)
    hashes, first = np.unique(hashes >> np.uint64(32), return_index=True)
    return np.column_stack([hashes[:ANCHORS], places[first[:ANCHORS]]]).astype(np.uint32)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """From 0 (nothing in common) to 1: the part of both texts' anchors that
    they share in the same order, estimated on the smallest hashes of both."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    compared = np.union1d(left[:, 0], right[:, 0])[:max(len(left), len(right))]
    _, i, j = np.intersect1d(left[:, 0], right[:, 0], assume_unique=True, return_indices=True)
    used = left[i, 0] <= compared[-1]
    ends: list[int] = []  # ends[n]: the smallest place that ends n + 1 anchors in order
    for place in right[j[used], 1][np.argsort(left[i[used], 1], kind="stable")].tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    shared = len(ends) / len(compared)
    return 2 * shared / (1 + shared)


def fingerprint_texts(docs: DataFrame, keep: list[str], texts: dict[str, str],
                      compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The columns ``keep``, a fingerprint for each text column in ``texts``
    (column: name of its fingerprint) and the likeness of pairs of text
    columns in ``compare`` (name: both columns).

    A null text counts as empty.  Empty texts are like each other and like
    nothing else.  Equal texts, such as repeated rows, have equal
    fingerprints.
    """
    pairs = compare or {}
    columns = list(dict.fromkeys([*texts, *(name for pair in pairs.values() for name in pair)]))

    def start():
        known: dict[bytes, np.ndarray] = {}

        def remembered(text: bytes) -> np.ndarray:
            if text not in known:
                if len(known) >= 8:
                    known.pop(next(iter(known)))
                known[text] = fingerprint(text)
            return known[text]

        def compute(values):
            made = [{name: remembered(value[name] or b"") for name in columns} for value in values]
            prints = [[base64.b64encode(row[name].tobytes()).decode() for row in made] for name in texts]
            return None, prints + [[likeness(row[a], row[b]) for row in made] for a, b in pairs.values()]
        return compute

    fields = [T.StructField(name, T.StringType()) for name in texts.values()] \
        + [T.StructField(name, T.DoubleType()) for name in pairs]
    return map_values(docs, keep, F.struct(*[F.col(name).cast("binary").alias(name) for name in columns]), fields, start)
