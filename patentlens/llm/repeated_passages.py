"""Removal of long byte strings that repeat anywhere in the corpus, with
sorted suffixes that are merged from many tasks.

Sorting a suffix for every byte would move hundreds of times the corpus, so
suffixes start at anchors only.  Every string of the sought length holds one:
the substring with the smallest hash.  Neighbouring strings share their
anchor, and equal strings have equal anchors at equal offsets.

1. Anchors that stand in one place only are dropped: nothing repeats there.
2. Each task sorts the suffixes at its remaining anchors into runs, one per
   bucket of anchors, and front-codes them: a suffix is stored as the length
   of the prefix it shares with the one before it, and the rest.
3. Each bucket merges its runs with a loser tree.  It keeps for every loser
   how much it shares with the winner, and never compares those bytes again.
4. In the merged order, strings around two anchors are equal where the
   suffixes share enough bytes and the bytes before the anchors are equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import KEY, cut, map_values, row_key, utf8

ANCHOR = 32  # bytes of an anchor
BUCKET_SUFFIXES = 150_000
# An anchor that would overfill a bucket is settled by window hashes, which need
# no group in one task.
HOT_PLACES = BUCKET_SUFFIXES
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every substring of ``length`` bytes, from hashes of halves."""
    def mix(values: np.ndarray) -> np.ndarray:
        return (values ^ values >> np.uint64(32)) * MULTIPLIER

    part, width, whole, covered = mix(data.astype(np.uint64) + np.uint64(1)), 1, None, 0
    while True:
        if length & width:
            count = len(data) - covered - width + 1
            whole = part if whole is None else mix(whole[:count] + part[covered:covered + count] * MULTIPLIER)
            covered += width
        if covered == length:
            return whole
        part = mix(part[:-width] * MULTIPLIER + part[width:])
        width *= 2


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, and the first and last start of the
    strings of ``length`` bytes that it is the anchor of."""
    if len(text) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), ANCHOR)
    lowest = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal ones
    width, window = 1, length - ANCHOR + 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < window:
        lowest = np.minimum(lowest[:width - window], lowest[window - width:])
    place = (lowest & LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes[place[first]].view(np.int64), place[first], first, np.append(first[1:], len(place)) - 1


# A sorted run.  Of each suffix: the length of the prefix shared with the one
# before, the whole length and the rest; the bytes before the anchor, nearest
# first, and how many; the text's number, the anchor's place and whether more
# documents have the same text.  Rests and bytes before are compressed.
RUN = [T.StructField("bucket", T.LongType())] + [
    T.StructField(name, T.BinaryType()) for name in ("shared", "lengths", "rests", "before", "before_lengths", "places")]


def front_coded(suffixes: list[tuple[bytes, bytes, tuple[int, int, bool]]]) -> list[bytes]:
    """One sorted run as the binary columns of RUN."""
    compress = zstandard.ZstdCompressor().compress
    suffixes.sort(key=lambda suffix: suffix[0])
    shared, last = [], b""
    for text, _, _ in suffixes:
        shared.append(common_prefix(last, text, 0))
        last = text
    return [np.array(shared, np.uint16).tobytes(), np.array([len(s[0]) for s in suffixes], np.uint16).tobytes(),
            compress(b"".join(text[skip:] for skip, (text, _, _) in zip(shared, suffixes, strict=True))),
            compress(b"".join(s[1] for s in suffixes)), np.array([len(s[1]) for s in suffixes], np.uint16).tobytes(),
            np.array([s[2] for s in suffixes], np.int64).tobytes()]


def common_prefix(left: bytes, right: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(left), len(right))
    a, b = left[known:end], right[known:end]
    if a == b:
        return end
    return end - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def decoded(shared: np.ndarray, lengths: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """(shared prefix with the one before, suffix) of a front-coded run."""
    last, at = b"", 0
    for skip, length in zip(shared.tolist(), lengths.tolist(), strict=True):
        last = last[:skip] + rests[at:at + length - skip]
        at += length - skip
        yield skip, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """(run, prefix shared with the suffix before) of all suffixes in order.

    Each inner node of the tree holds the loser of its match as (shared,
    suffix, run), where ``shared`` counts the bytes in common with the winner
    of that match.  Of two suffixes, the one that shares more with the last
    suffix put out is the smaller; only if both share the same do bytes have
    to be compared, from there on.
    """
    end = (-1, b"", -1)  # after all suffixes

    def match(a, b):
        """(winner, loser)"""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        shared = common_prefix(a[1], b[1], a[0])
        if (a[1][shared:shared + 1], a[2]) > (b[1][shared:shared + 1], b[2]):
            a, b = b, a
        return a, (shared, b[1], b[2])

    def head(run):
        return next(((shared, suffix, run) for shared, suffix in runs[run]), end) if run < len(runs) else end

    size = 1 << max(len(runs) - 1, 0).bit_length()
    losers = [end] * size
    winners = [end] * size + [head(run) for run in range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while winner[0] >= 0:
        yield winner[2], winner[0]
        node = winner[2] + size
        winner = head(winner[2])
        while node > 1:
            node //= 2
            winner, losers[node] = match(winner, losers[node])


def equal_strings(shared: np.ndarray, lengths: np.ndarray, before: np.ndarray, before_lengths: np.ndarray,
                  copied: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of suffixes in order: which have strings around their anchor that
    another one, or a copy of the text, has too, as (suffix, least offset, greatest offset) of the
    anchor in the string."""
    offsets = length - ANCHOR + 1
    repeated = np.zeros((len(shared), offsets + 2), np.int8)
    left = np.zeros(len(shared), np.uint64)
    for offset in range(offsets):
        if offset:
            left = (left + before[:, offset - 1] + np.uint64(1)) * MULTIPLIER
            left ^= left >> np.uint64(32)
        held = np.flatnonzero((lengths >= length - offset) & (before_lengths >= offset))
        repeated[held, offset + 1] = copied[held]
        right = np.cumsum(shared < length - offset).astype(np.uint64)
        both = (left[held] + right[held]) * MULTIPLIER
        order = np.argsort(both)
        same = both[order[1:]] == both[order[:-1]]
        repeated[held[order[1:][same]], offset + 1] = repeated[held[order[:-1][same]], offset + 1] = 1
    change = np.diff(repeated, axis=1)
    suffix, least = np.nonzero(change == 1)
    return suffix, least, np.nonzero(change == -1)[1] - 1


def packed_texts(keyed: DataFrame) -> DataFrame:
    """The same rows with their text compressed, for joins that move it."""
    def start():
        compress = zstandard.ZstdCompressor().compress
        return lambda texts: (None, [[compress(text) for text in texts]])

    kept = [name for name in keyed.columns if name != "text"]
    return map_values(keyed, kept, F.col("text"), [T.StructField("packed", T.BinaryType())], start)


def _merge_bucket(table: pa.Table, length: int) -> pa.Table:
    unpack = zstandard.ZstdDecompressor().decompress
    runs = [run | {name: unpack(run[name]) for name in ("rests", "before")} for run in table.to_pylist()]
    numbers = {name: [np.frombuffer(run[name], np.uint16) for run in runs] for name in ("shared", "lengths", "before_lengths")}
    merged = np.array(list(merge_runs([decoded(*parts) for parts in zip(
        numbers["shared"], numbers["lengths"], [run["rests"] for run in runs], strict=True)])), np.int64)
    order = np.empty(len(merged), np.int64)  # from the merged order to the runs one after another
    order[np.argsort(merged[:, 0], kind="stable")] = np.arange(len(merged))
    before_lengths = np.concatenate(numbers["before_lengths"]).astype(np.int64)
    before = np.zeros((len(merged), length - ANCHOR), np.uint8)
    before[np.arange(length - ANCHOR) < before_lengths[:, None]] = np.frombuffer(b"".join(run["before"] for run in runs), np.uint8)
    places = np.concatenate([np.frombuffer(run["places"], np.int64) for run in runs]).reshape(-1, 3)[order]
    suffix, least, greatest = equal_strings(merged[:, 1], np.concatenate(numbers["lengths"])[order].astype(np.int64),
                                            before[order], before_lengths[order], places[:, 2], length)
    found = places[suffix]
    return pa.table({"doc": found[:, 0], "first": found[:, 1] - greatest, "end": found[:, 1] - least + length})


def _runs(chosen: DataFrame, length: int, buckets: int) -> DataFrame:
    """Front-coded runs of the suffixes at the chosen anchors."""
    def start():
        unpack = zstandard.ZstdDecompressor().decompress

        def compute(values):
            runs, columns, waiting = defaultdict(list), [[] for _ in RUN], 0

            def flush():
                for bucket, suffixes in runs.items():
                    for column, value in zip(columns, [bucket, *front_coded(suffixes)], strict=True):
                        column.append(value)
                runs.clear()

            for value in values:
                text = unpack(value["packed"])
                hashes, places, first, last = (part[value["chosen"]].tolist() for part in anchors(text, length))
                for code, place, begin, end in zip(hashes, places, first, last, strict=True):
                    runs[code % buckets].append((text[place:end + length], text[begin:place][::-1],
                                                 (value["doc"], place, value["rows"] > 1)))
                waiting += len(hashes)
                if waiting > 200_000:
                    flush()
                    waiting = 0
            flush()
            return [0] * len(columns[0]), columns
        return compute

    return map_values(chosen, [], F.struct("packed", "doc", "rows", "chosen"), RUN, start)


def _hot_strings(chosen: DataFrame, length: int) -> DataFrame:
    """Repeated strings around very frequent anchors: (doc, first, end)."""
    fields = [T.StructField(name, T.LongType()) for name in ("anchor", "offset", "string", "first")]

    def start():
        unpack = zstandard.ZstdDecompressor().decompress

        def compute(values):
            rows, columns = [], [[] for _ in fields]
            for row, value in enumerate(values):
                text = unpack(value["packed"])
                strings = rolling_hashes(np.frombuffer(text, np.uint8), length).view(np.int64)
                for code, place, begin, end in zip(*(part[value["chosen"]] for part in anchors(text, length)), strict=True):
                    starts = np.arange(begin, end + 1)
                    rows += [row] * len(starts)
                    for column, part in zip(columns, (np.full(len(starts), code), place - starts, strings[starts], starts), strict=True):
                        column.extend(part.tolist())
            return rows, columns
        return compute

    strings = cut(map_values(chosen, ["doc", "rows"], F.struct("packed", "chosen"), fields, start))
    same = ["anchor", "offset", "string"]
    repeated = cut(strings.groupBy(*same).agg(F.sum("rows").alias("places")).where("places > 1").drop("places"))
    return strings.join(repeated, same).select("doc", "first", (F.col("first") + length).alias("end"))


def repeated_strings(keyed: DataFrame, length: int) -> DataFrame:
    """(key, spans) of texts (key, text) with repeated strings; a span is
    (first byte, byte after the last) and may overlap others."""
    def start():
        return lambda texts: (None, [[anchors(text, length)[0] for text in texts]])

    listed = map_values(keyed, KEY, F.col("text"), [T.StructField("anchors", T.ArrayType(T.LongType()))], start)
    # Documents with the same text go on as one, which is marked as copied.
    listed = cut(listed.where(F.size("anchors") > 0).groupBy(*KEY).agg(F.first("anchors").alias("anchors"), F.count("*").alias("rows"))
                 .withColumn("doc", F.monotonically_increasing_id()))
    places = listed.select("doc", "rows", F.posexplode("anchors").alias("number", "anchor"))
    repeated = cut(places.groupBy("anchor").agg(F.sum("rows").alias("places")).where("places > 1"))
    totals = repeated.agg(F.sum(F.when(F.col("places") <= HOT_PLACES, F.col("places"))), F.max("places")).first()
    chosen = places.drop("rows").join(repeated, "anchor").groupBy("doc", (F.col("places") > HOT_PLACES).alias("hot")) \
        .agg(F.sort_array(F.collect_list("number")).alias("chosen"))
    chosen = cut(chosen.join(listed.select("doc", "rows", *KEY), "doc"))

    texts = packed_texts(keyed.select(*KEY, "text")).dropDuplicates(KEY)
    runs = _runs(texts.join(chosen.where("not hot"), KEY), length, (totals[0] or 0) // BUCKET_SUFFIXES + 1)
    found = runs.groupBy("bucket").applyInArrow(
        lambda table: _merge_bucket(table, length), "doc long, first long, end long")
    if (totals[1] or 0) > HOT_PLACES:
        found = found.unionByName(_hot_strings(texts.join(chosen.where("hot"), KEY), length))
    spans = found.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"))
    return spans.join(listed.select("doc", *KEY), "doc").select(*KEY, "spans")


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document without the bytes that lie in a string of
    ``length`` bytes which also starts anywhere else, in the same document or
    another: ``n_bytes`` before, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the bytes left.

    Strings are judged on the texts as they come, so no copy is spared, and
    never cross documents.  A null text counts as empty.  Repeated rows are
    copies of each other.  An empty table gives an empty result.
    """
    keyed = docs.select(F.col(id).alias("id"), *row_key(text), utf8(text).alias("text"))
    spans = cut(repeated_strings(keyed, length))

    def start():
        unpack = zstandard.ZstdDecompressor().decompress

        def compute(values):
            columns = [[] for _ in fields]
            for value in values:
                content, kept, at, removed, runs = unpack(value["packed"]), [], 0, 0, 0
                for span in value["spans"] or []:
                    first, end = span["first"], span["end"]
                    if first > at or not runs:
                        kept.append(content[at:first])
                        runs += 1
                        at = first
                    removed += max(end - at, 0)
                    at = max(at, end)
                kept.append(content[at:])
                for column, result in zip(columns, (len(content), removed, runs, b"".join(kept)), strict=True):
                    column.append(result)
            return None, columns
        return compute

    fields = [*[T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")],
              T.StructField("kept", T.BinaryType())]
    joined = packed_texts(keyed).join(spans, KEY, "left")
    return map_values(joined, ["id"], F.struct("packed", "spans"), fields, start).withColumnRenamed("id", id)
