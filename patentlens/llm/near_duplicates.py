"""Near-duplicate documents: an exact Jaccard join on word shingles.

1. Every document becomes its sorted set of shingle hashes.  Documents with
   the same set fall together at once; one stands for all of them.
2. Min-hash bands tell which sets can be similar at all; sets that share a
   band, directly or through others, form a block.
3. A block's sets are compared in tiles.  A large block is cut by size bands,
   of which only neighbours can reach the similarity, and these into parts,
   so that a tile's memory is bounded whatever the block's size.
4. In a tile, hashed bitmap signatures bound each overlap from above by bit
   counts; only pairs that can still reach the similarity have their sorted
   arrays intersected.  Pairs already linked through others are skipped, so a
   group of n copies gives n - 1 links rather than all its pairs.
5. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from patentlens.llm.common import KEY, cut, map_values, row_key, small, utf8
from patentlens.operators.components import component_labels

BAND_ROWS = 4
# Most pairs at the very threshold that may share no band.
MISSED = 1e-9
# Widest signature; smaller sets get narrower ones.
SIGNATURE_BITS = 4096
TILE_SHINGLES = 1_000_000
# Hashes that one task keeps; they take 18 MB, a million would take 131 MB.
REMEMBERED_WORDS = 100_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembered 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A-Z in
    lower case; a shorter text is one run."""
    split = text.lower().split()
    codes = np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
    length = min(words, len(codes))
    if not length:
        return codes
    shingles = np.full(len(codes) - length + 1, length, np.uint64)
    for offset in range(length):
        shingles = (shingles + codes[offset:offset + len(shingles)]) * MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles)


def band_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One hash for each group of BAND_ROWS min-hashes."""
    lowest = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for begin in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (multipliers[:, None] * shingles[begin:begin + 4096]).min(axis=1))
    rows = lowest.reshape(-1, BAND_ROWS)
    bands = np.arange(len(rows), dtype=np.uint64)
    for row in rows.T:
        bands = (bands + row) * MULTIPLIER
        bands ^= bands >> np.uint64(32)
    return bands.view(np.int64)


def _sets(docs: DataFrame, id: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: its key, the size and digest of its set, its bands."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    drawn = np.random.default_rng(7).integers(0, 1 << 62, bands * BAND_ROWS, dtype=np.uint64)
    multipliers = drawn * np.uint64(2) + np.uint64(1)

    def start():
        hashes = WordHashes()

        def compute(texts):
            sizes, digests, bands = [], [], []
            for value in texts:
                shingles = shingle_set(value, words, hashes)
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                bands.append(band_hashes(shingles, multipliers) if len(shingles) else [])
            return None, [sizes, digests, bands]
        return compute

    fields = [T.StructField("size", T.LongType()), T.StructField("digest", T.BinaryType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]
    return map_values(docs.select(F.col(id).alias("id"), *row_key(id, text), F.col(text).alias("body")),
                      ["id", *KEY], utf8("body"), fields, start)


def _blocks(sets: DataFrame) -> DataFrame:
    """(digest, block) of the sets that share a band with others: every set
    points to the smallest one in each of its bands."""
    banded = sets.select("digest", F.explode("bands").alias("band"))
    shared = cut(banded.groupBy("band").agg(F.min("digest").alias("dst"), F.max("digest").alias("high"))
                 .where("dst < high").select("band", "dst"))
    links = banded.join(small(shared), "band").where("digest != dst").select(F.col("digest").alias("src"), "dst").distinct()
    labels = component_labels(links)
    return labels.select(F.col("src").alias("digest"), F.col("dst").alias("block")).unionByName(
        labels.select(F.col("dst").alias("digest"), F.col("dst").alias("block")).distinct())


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """The members with the tiles that each has to be in, so that any two
    sets of a block that can be similar meet in one of them."""
    # Similar sets lie in the same or in neighbouring bands of this width.
    width = -math.log(percent / 100 - 0.001)
    total = cut(members.groupBy("block").agg(F.sum("size").alias("total")))
    band = F.when(F.col("total") <= TILE_SHINGLES, 0).otherwise(F.floor(F.log("size") / width)).cast("int")
    banded = members.join(small(total), "block").withColumn("band", band)
    parts = banded.groupBy("block", "band").agg(F.ceil(F.sum("size") / TILE_SHINGLES).cast("int").alias("parts")) \
        .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("band", "parts"))).alias("parts"))
    part = F.pmod(F.xxhash64("digest"), F.col("parts")[F.col("band")]).cast("int")

    def tiles(offset: int) -> Column:
        """Pairs of this set's part with each part ``offset`` bands away."""
        other = F.col("band") + offset
        count = F.coalesce(F.try_element_at("parts", other), F.lit(0))
        mine = F.struct(F.col("band").alias("band"), F.col("part").alias("part"))
        numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

        def pair(number: Column) -> Column:
            theirs = F.struct(other.alias("band"), number.alias("part"))
            return F.struct(F.least(mine, theirs).alias("low"), F.greatest(mine, theirs).alias("high"))
        return F.transform(numbers, pair)

    return banded.join(small(cut(parts)), "block").withColumn("part", part) \
        .select("digest", *KEY, F.explode(F.concat(tiles(-1), tiles(0), tiles(1))).alias("tile"), "block")


def bitmap_signatures(sets: list[np.ndarray], largest: int) -> np.ndarray:
    """One row of bits per set, wide enough for sets of up to ``largest`` shingles."""
    bits = min(SIGNATURE_BITS, max(64, 1 << int(4 * largest - 1).bit_length()))
    signatures = np.zeros((len(sets), bits), bool)
    for row, shingles in zip(signatures, sets, strict=True):
        row[shingles % np.uint64(bits)] = True
    return np.packbits(signatures, axis=1).view(np.uint64)


def linked_pairs(digests: list[bytes], sets: list[np.ndarray], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect all sets of the tile which similar pairs connect."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), digests[i]))
    digests, sets = [digests[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(shingles) for shingles in sets])
    group = np.arange(len(sets))
    links = []
    begin = stop = 0
    for i in range(len(sets)):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        if i == stop:
            # Sets of up to twice this size, and those that they can be similar to.
            begin, largest = i, 2 * sizes[i]
            stop = np.searchsorted(sizes, largest)
            signatures = bitmap_signatures(sets[begin:np.searchsorted(sizes, largest * 100 // percent, "right")], largest)
        others = i + 1 + np.flatnonzero(group[i + 1:end] != group[i])
        apart = np.bitwise_count(signatures[others - begin] ^ signatures[i - begin]).sum(axis=1, dtype=np.int64)
        both = sizes[others] + sizes[i]
        # Sets that differ in `apart` bits differ in that many shingles at least.
        others = others[(100 + percent) * ((both - apart) // 2) >= percent * both]
        while len(others):
            j, others = others[0], others[1:]
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                links.append((digests[i], digests[j]))
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
    return links


def _links(docs: DataFrame, tiles: DataFrame, id: str, text: str, words: int, percent: int) -> DataFrame:
    """Similar pairs (src, dst) of digests, as many as connect the groups."""
    def start():
        hashes = WordHashes()
        return lambda texts: (None, [[shingle_set(value, words, hashes).tobytes() for value in texts]])

    texts = docs.select(*row_key(id, text), F.col(text).alias("body")).join(
        small(cut(tiles.groupBy("digest", *KEY).agg(F.collect_list(F.struct("block", "tile")).alias("tiles")))), KEY)
    sets = map_values(texts, ["digest", "tiles"], utf8("body"), [T.StructField("shingles", T.BinaryType())], start) \
        .select("digest", "shingles", F.explode("tiles").alias("tile"))

    def compare(tile: pa.Table) -> pa.Table:
        found = linked_pairs(tile["digest"].to_pylist(),
                             [np.frombuffer(held, np.uint64) for held in tile["shingles"].to_pylist()], percent)
        return pa.table({"src": pa.array([a for a, _ in found], pa.binary()), "dst": pa.array([b for _, b in found], pa.binary())})

    return sets.select("digest", "shingles", F.xxhash64("tile").alias("tile")).groupBy("tile") \
        .applyInArrow(compare, "src binary, dst binary").where("src != dst")


def _grouped(docs: DataFrame, id: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: its id and key, the size of its set and its group, which
    is null without words."""
    sets = cut(_sets(docs, id, text, words, percent))
    distinct = cut(sets.where("size > 0").dropDuplicates(["digest"]))
    members = distinct.select("digest", "size", *KEY).join(small(cut(_blocks(distinct))), "digest")
    links = cut(_links(docs, _tiles(cut(members), percent), id, text, words, percent))
    groups = component_labels(links).select(F.col("src").alias("digest"), F.col("dst").alias("group"))
    return cut(sets.select("id", *KEY, "size", "digest").join(small(groups), "digest", "left")
               .select("id", *KEY, "size", F.when(F.col("size") > 0, F.coalesce("group", "digest")).alias("group")))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, the size of its set, and
    ``component_id``, the smallest id of its group of near-duplicates.

    Two documents are linked when their sets' overlap is at least ``percent``
    hundredths of their union, and groups are whatever links connect.  A text
    without words, or a null one, has an empty set and is linked with
    nothing.  Repeated rows have equal sets and fall together.  A null id
    never names a group that has another id.  An empty table gives an empty
    result.
    """
    grouped = _grouped(docs, id, text, words, percent)
    first = cut(grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("first"), F.count("*").alias("held"))
                .where("held > 1").select("group", "first"))
    return grouped.join(small(first), "group", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest id.

    Rows are told apart by id and text, so texts that share an id are judged
    one by one, and of rows that repeat both, one stays.  Rows without an id
    come after all others.  Texts without words all stay.
    """
    members = _grouped(docs, id, text, words, percent).where("group is not null")
    place = F.struct(F.col("id").isNull().alias("without id"), "id", *KEY)
    first = cut(members.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("held"))
                .where("held > 1").select("group", F.col("first.key_a").alias("first_a"), F.col("first.key_b").alias("first_b")))
    stays = (F.col("key_a") == F.col("first_a")) & (F.col("key_b") == F.col("first_b"))
    spare = cut(members.join(small(first), "group").groupBy(*KEY, stays.alias("stays")).agg(F.count("*").alias("rows"))
                .where("not stays or rows > 1").select(*KEY, "stays"))
    keyed = docs.select(F.struct("*").alias("doc"), *row_key(id, text))
    single = keyed.join(small(spare), KEY, "left_anti")
    repeated = cut(spare.where("stays").select(*KEY))
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(small(repeated), KEY, "left_semi").dropDuplicates(KEY))
    return single.select(*[F.col("doc")[name].alias(name) for name in docs.columns])
