"""A trie of conversations by their turns, with totals for every subtree.

Conversations that begin alike share nodes, so the trie shows what a model
would read again and again, and how many tokens a shared prefix saves.

*Nodes.*  A prefix is known by a digest of its turns, each hashed together
with its place, so digests are running totals (by exclusive or) that a window
can build.  Long conversations are cut into blocks whose totals are combined,
so none has to pass through one task.

*Subtree totals* come from parallel tree contraction.  Each round **rakes** the
leaves, adding their totals to their parents, and **compresses** chains of
nodes with one child: a node is taken out of a chain if its depth has the
round's bit set and its child's depth has not, which halves a chain without
ever taking two neighbours.  Its child goes to its parent and keeps note of
what it skips.  So a tree is gone after a number of rounds that grows with the
logarithm of its depth, not with its depth.  The rounds are then replayed backwards: each
node that was taken out gets its own total from that of its child.

Every round is stored in the shared checkpoint folder, and the rounds shrink,
so all of them together are about as large as the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.llm.common import KEY, cut, row_key
from patentlens.operators.numbering import number_within_groups

# Turns of a conversation whose digests are built in one go.
BLOCK = 1_000
# Nodes with more children than this are sent to the children, rather than these to them.
MANY_CHILDREN = 10_000

WORD = r"[^\x20\x09-\x0D]+"


def prefixes(turns: DataFrame, order: str = "turn") -> DataFrame:
    """(conv_id, depth, key_a, key_b, before_a, before_b, words) for each turn:
    digests of the conversation up to and before the turn, the words in it.

    Turns are ordered by ``order``, nulls first, and equal ones by a hash of
    their content."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col(order).alias("turn"), role.alias("role"), text.alias("text")) \
        .select("conv_id", "turn", *row_key("role", "text"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    placed = number_within_groups(hashed, ["conv_id"], [F.col("turn").asc_nulls_first(), *map(F.col, KEY)], "depth") \
        .withColumn("block", F.floor(F.col("depth") / BLOCK)).withColumn("depth", F.col("depth") + 1) \
        .withColumns({key: F.xxhash64("depth", key) for key in KEY})
    in_block = Window.partitionBy("conv_id", "block").orderBy("depth")
    placed = cut(placed.withColumns({f"to_{key}": F.bit_xor(key).over(in_block) for key in KEY}))
    # What the blocks before add; conversations of one block have none.
    blocks = placed.groupBy("conv_id", "block").agg(*[F.bit_xor(key).alias(f"block_{key}") for key in KEY])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("conv_id", "block", *[F.bit_xor(f"block_{key}").over(earlier).alias(f"block_{key}") for key in KEY]) \
        .where(F.col("block") > 0)

    def up_to(key: str) -> Column:
        return F.col(f"to_{key}").bitwiseXOR(F.coalesce(f"block_{key}", F.lit(0)))

    return placed.join(offsets, ["conv_id", "block"], "left").select(
        "conv_id", "depth", *[up_to(key).alias(key) for key in KEY],
        *[up_to(key).bitwiseXOR(F.col(key)).alias(key.replace("key", "before")) for key in KEY], "words")


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix: its digest and that of its parent, depth,
    smallest and number of conversations, children and words of its last turn.
    The root's digest is (0, 0)."""
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"), F.lit(None).cast("long").alias("before_a"),
                F.lit(None).cast("long").alias("before_b"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = turns.groupBy(*KEY, "before_a", "before_b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")).unionByName(root)
    nodes = cut(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("before_a").alias("key_a"), F.col("before_b").alias("key_b")) \
        .agg(F.count("*").alias("n_children"))
    return cut(nodes.join(children, KEY, "left").fillna(0, ["n_children"]))


def with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with ``parent_conv_id``, the smallest conversation of the parent."""
    parents = nodes.select(F.col("key_a").alias("before_a"), F.col("key_b").alias("before_b"),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    # There is at most one such node per MANY_CHILDREN nodes.
    large = F.broadcast(parents.where(F.col("n_children") > MANY_CHILDREN).drop("n_children"))
    rest = parents.where(F.col("n_children").between(1, MANY_CHILDREN)).drop("n_children")
    on = ["before_a", "before_b"]
    return nodes.join(large, on).unionByName(nodes.join(large, on, "left_anti").join(rest, on, "left"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): each value added up over the node and all below it.

    ``tree`` holds one row per node: ``node`` and ``parent`` (null for a root)
    of any type, ``depth`` (int) and ``children``, their number."""
    above = [f"above_{value}" for value in values]
    live = cut(tree.select("node", "parent", "depth", F.col("children").cast("long").alias("children"), *values,
                           *[F.lit(0).cast("long").alias(name) for name in above],
                           F.lit(False).alias("gone"), F.lit(None).cast(tree.schema["node"].dataType).alias("child")))
    bits = max(1, (tree.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds = [live]
    while live.where("children > 0").limit(1).count():
        live = cut(contract(live, values, above, (len(rounds) - 1) % bits))
        rounds.append(live)
        live = live.where("not gone")
    totals = None
    for done in reversed(rounds):
        leaves = done.where("not gone and children = 0").select("node", *values)
        known = leaves if totals is None else totals.unionByName(leaves)
        below = known.select(F.col("node").alias("child"), *[F.col(value).alias(f"below_{value}") for value in values])
        taken = done.where("gone").join(below, "child") \
            .select("node", *[(F.col(value) + F.col(f"below_{value}")).alias(value) for value in values])
        totals = cut(known.unionByName(taken))
    return totals


def contract(live: DataFrame, values: list[str], above: list[str], bit: int) -> DataFrame:
    """One round: the tree without its leaves and without every other node of
    its chains.  The latter are marked ``gone`` and hold their own part of
    their total and the child that has the rest."""
    inner = F.col("children") > 0
    # Aggregated before the shuffle, so a node with very many children is no burden.
    below = live.groupBy(F.col("parent").alias("node")).agg(
        F.count_if(inner).alias("left"),
        F.max(F.when(inner, F.struct("depth", "node", *above))).alias("only"),
        *[F.coalesce(F.sum(F.when(~inner, F.col(value) + F.col(f"above_{value}"))), F.lit(0)).alias(f"raked_{value}")
          for value in values])

    def has_bit(depth: Column) -> Column:
        return F.shiftright(depth, bit).bitwiseAND(F.lit(1)) == 1

    raked = live.where(inner).join(below, "node").select(
        "node", "parent", "depth", F.col("left").alias("children"), "only", *above,
        *[(F.col(value) + F.col(f"raked_{value}")).alias(value) for value in values],
        ((F.col("left") == 1) & F.col("parent").isNotNull() & has_bit(F.col("depth")) & ~has_bit(F.col("only.depth"))).alias("gone"))
    skipped = raked.where("gone").select(
        F.col("only.node").alias("node"), F.col("parent").alias("new_parent"),
        *[(F.col(value) + F.col(f"above_{value}")).alias(f"skipped_{value}") for value in values])
    own = [F.when(F.col("gone"), F.col(value) + F.col(f"only.above_{value}")).otherwise(F.col(value)).alias(value) for value in values]
    return raked.join(skipped, "node", "left").select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "children", *own,
        *[(F.col(f"above_{value}") + F.coalesce(f"skipped_{value}", F.lit(0))).alias(f"above_{value}") for value in values],
        "gone", F.when(F.col("gone"), F.col("only.node")).alias("child"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, order: str = "turn") -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie over ``turns`` (conv_id, role, text and the
    column that orders them).

    ``nodes`` has one row per distinct sequence of first turns: ``conv_id``, the
    smallest conversation that begins with it, and ``depth``, which identify
    it; the parent's conv_id; its conversations, children, leaves below, and the
    words that are saved below if shared turns are read once.  ``ends`` lists
    every conversation with the key of the node where it ends.

    Null roles and texts count as empty, turns without a conv_id are left out,
    and a turn that is repeated stands twice.  ``conversations`` lists all
    conv_ids, with those that have no turns and end at the root; by default it
    is those of the turns.  Without conversations there are no nodes."""
    begun = cut(prefixes(turns, order))
    if conversations is None:
        conversations = begun.select("conv_id")
    conversations = cut(conversations.select("conv_id").where("conv_id is not null").distinct())
    nodes = cut(with_parents(trie_nodes(begun, conversations)))
    identity = F.struct("conv_id", "depth")
    tree = nodes.select(
        identity.alias("node"), F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
        .alias("parent"), "depth", F.col("n_children").alias("children"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    last = begun.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("last"))
    ends = conversations.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"last.{key}", F.lit(0)).alias(key) for key in KEY])
    return nodes.join(totals, ["conv_id", "depth"]).select(
        *KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def id_digests(ends: DataFrame, digest: str) -> DataFrame:
    """(key_a, key_b, digest): the SHA-256 of the ids of each key, in ascending
    order and joined by commas.

    Sorted ranges of ids are joined in parallel, however many share a key, and
    the joined texts are then hashed as they stream by."""
    parts = "key_a long, key_b long, first long, ids string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(ids) else []
            texts = [",".join(map(str, group.tolist())) for group in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())]
                                             if len(ids) else [pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
                                             names=["key_a", "key_b", "first", "ids"])

    def hash_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("key_a", "key_b", "ids"))):
                if key == (a, b):
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        yield rows([(*key, state.hexdigest())] if key else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["key_a", "key_b", digest])

    ends = ends.select(*KEY, F.col("conv_id").cast("long").alias("id"))
    joined = ends.repartitionByRange(*KEY, "id").sortWithinPartitions(*KEY, "id").mapInArrow(join, parts)
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(hash_joined, f"key_a long, key_b long, `{digest}` string")
