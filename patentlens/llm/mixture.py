"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate that brings its share of the words to its
target weight.  A document's number of copies is a Poisson draw with that
rate as its mean, found by inverting the distribution at a uniform number
hashed from the document, so a rerun draws the same copies and no task needs
to know what others drew.  The copies are then shuffled over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.llm.common import cut, small

# A draw with a larger mean is the sum of draws with at most this mean, for
# which e^-mean and the table of probabilities stay short and exact.
LARGEST_MEAN = 16.0
TABLE_LENGTH = 96


def tempered_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.5) -> DataFrame:
    """(source, weight): each source's characters raised to ``power``, which
    lifts small sources against large ones; a power of 1 keeps their shares."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(_size(text).alias("size"))
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def _size(text: str) -> Column:
    return F.sum(F.coalesce(F.length(text), F.lit(0)).cast("double"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text",
                     growth: float = 1.0) -> DataFrame:
    """(source, rate): how often each document of the source should appear on
    average, for an output of ``growth`` times the input's characters in
    which the sources' shares follow ``weights`` (source, weight)."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(_size(text).alias("size"))
    weighted = cut(sizes.join(weights.select(F.col("source").alias("wanted"), "weight"),
                              F.col("source").eqNullSafe(F.col("wanted")), "left")
                   .select("source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    total = weighted.where("size > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(growth) * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")
    return weighted.join(F.broadcast(total)).select(
        "source", F.when((F.col("size") > 0) & (F.col("all_weight") > 0), rate).otherwise(0.0).alias("rate"))


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TABLE_LENGTH)), start,
        lambda state, k: F.struct((state["p"] * mean / k).alias("p"),
                                  F.concat(state["sums"], F.array(F.element_at(state["sums"], -1)
                                                                  + state["p"] * mean / k)).alias("sums")),
        lambda state: state["sums"])


def mix_sources(docs: DataFrame, weights: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
                growth: float = 1.0, seed: int = 0, copy: str | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as its Poisson draw says, in random
    order; ``copy`` names a column that numbers a document's copies from 1.

    Sources missing from ``weights``, with weight 0 or without any text do
    not appear; a null source is a source like others.  Rows that repeat id
    and text draw the same number.  An empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, source, text, growth)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1).cast("long"))
    tables = cut(rates.where("rate > 0").withColumn("draws", draws).select(
        F.col("source").alias("mixed source"), F.col("draws").alias("mixed draws"),
        _distribution(F.col("rate") / F.col("draws")).alias("mixed distribution")))

    def draw(hashed: Column, number: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(hashed, number), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("mixed distribution", lambda reached: reached <= chance))

    # The one-element array binds the document's hash, so the text is hashed once.
    copies = F.transform(
        F.array(F.xxhash64(F.lit(seed), id, text)),
        lambda hashed: F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("mixed draws")), F.lit(0),
                                   lambda total, number: total + draw(hashed, number)))[0]
    columns = [docs[name] for name in docs.columns]
    number = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    drawn = docs.join(small(tables), docs[source].eqNullSafe(F.col("mixed source"))) \
        .select(*columns, number.alias("mixed copy"))
    order = F.xxhash64(F.lit(seed), F.col("mixed copy"), id, text)
    shuffled = drawn.withColumn("mixed order", order).repartition("mixed order").sortWithinPartitions("mixed order")
    return shuffled.select(*docs.columns, *([F.col("mixed copy").cast("long").alias(copy)] if copy else []))
