"""Party names that differ by one or two characters.

Comparing all names with all others is out of the question, so each name lists
keys of which two similar names always share one:

* Short names list what is left of them after deleting up to two characters.
  Two names within two edits have such a remainder in common.
* Long names, for which these are too many, list their rarest stretches of five
  characters.  Two edits touch at most ten stretches, so the eleven rarest of
  one name always meet those of the other, and common endings such as
  "corporation" hardly ever count among them.

Names that share a key are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Names of up to this many characters are short.  Somewhat longer ones list both kinds of keys, to meet either.
SHORT = 16
STRETCH = 5
RARE = MAX_EDITS * STRETCH + 1
# The most frequent stretches that are told apart by their frequency; all others count as equally rare.
FREQUENT = 100_000


def remainders(name: Column) -> Column:
    """What is left after deleting up to two characters: those at i and j,
    where places after the end delete nothing."""
    end = F.length(name)

    def without(i: Column, j: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1), F.substring(name, j + 1, end))

    pairs = F.transform(F.sequence(F.lit(1), end + 1), lambda i: F.transform(F.sequence(i + 1, end + 2), lambda j: without(i, j)))
    return F.array_distinct(F.flatten(pairs))


def rare_stretches(names: DataFrame) -> DataFrame:
    """(name, records, key): the rarest stretches of each name.  A stretch that
    repeats within a name counts each time."""
    stretches = F.array_sort(F.transform(F.sequence(F.lit(1), F.length("name") - STRETCH + 1), lambda i: F.substring("name", i, F.lit(STRETCH))))
    all_of = names.withColumn("stretches", stretches)
    frequent = all_of.select(F.explode("stretches").alias("stretch")).groupBy("stretch").agg(F.count("*").alias("held")) \
        .where("held > 1").orderBy(F.desc("held"), "stretch").limit(FREQUENT)
    numbered = F.transform("stretches", lambda s, i: F.struct(s.alias("stretch"), (i + 1 - F.array_position("stretches", s)).alias("again")))
    held = all_of.select("name", "records", F.explode(numbered).alias("s")).select("name", "records", "s.*") \
        .join(F.broadcast(frequent), "stretch", "left")
    rarest = F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "stretch", "again"))), 1, RARE)
    return held.groupBy("name", "records").agg(rarest.alias("rarest")) \
        .select("name", "records", F.explode("rarest").alias("r")).select("name", "records", F.xxhash64("r.stretch", "r.again").alias("key"))


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs of different names within two edits: ``name``, the one with
    more records (the smaller if equal), ``variant``, their distance and
    records.  ``names`` holds distinct names and their ``records``."""
    short = names.where(F.length("name") <= SHORT + MAX_EDITS) \
        .select("name", "records", F.explode(F.transform(remainders(F.col("name")), lambda r: F.xxhash64(r))).alias("key"))
    keys = short.unionByName(rare_stretches(names.where(F.length("name") > SHORT)))
    other = keys.select("key", F.col("name").alias("other"), F.col("records").alias("other_records"))
    first = F.struct(-F.col("records"), F.col("name")) < F.struct(-F.col("other_records"), F.col("other"))
    close = F.levenshtein("name", "other", MAX_EDITS)
    return keys.join(other, "key").where(first & (F.abs(F.length("name") - F.length("other")) <= MAX_EDITS)) \
        .withColumn("distance", close).where("distance >= 0") \
        .select("name", F.col("other").alias("variant"), "distance", F.col("records").alias("name_records"),
                F.col("other_records").alias("variant_records")).distinct()
