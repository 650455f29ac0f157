"""Connected groups of party names that appear together on applications.

Each record links its names to the smallest name on it, a star per record,
so the name graph keeps the connectivity of "appear together" without ever
listing the pairs of names within a record.  Components are then found with
the alternating large-star / small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014):

* large-star: every node links each larger neighbour to the smallest node of
  its neighbourhood (itself included);
* small-star: every node links itself and each smaller neighbour to the
  smallest of them.

Both steps keep the components and only ever point edges from a larger to a
smaller name.  They stop when the edges form stars: every name points to one
name that points nowhere, which is then the smallest name of its component.
That takes O(log n) rounds rather than the diameter of the graph, and it is
exact: the loop runs until the stars are reached, with no round limit.

Every step is a grouped ``min`` (with a map-side partial aggregate, so a name
on millions of records is reduced before the shuffle) joined back to the
edges, and the edge count never grows beyond the input's.  The edges are
written to the shared folder after each round to cut lineage, so a lost
executor costs a re-read of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.jsontext import string_members_named
from patentlens.functions.text import norm
from patentlens.session import materialize

# Member keys whose string values are party names.
NAME_KEYS = ["assigneeNameText", "applicantNameText", "orgName", "entityName", "organizationName"]


def name_edges(records: DataFrame) -> DataFrame:
    """Distinct (record_id, name); a name's identity is its normal form."""
    names = F.transform(string_members_named(F.col("doc"), NAME_KEYS), lambda v: F.trim(norm(v)))
    edges = records.select("record_id", F.explode(F.array_distinct(names)).alias("name"))
    return edges.where(F.col("name") != "")


def _record_stars(edges: DataFrame) -> DataFrame:
    """(src, dst): every name of a record points to the record's smallest name."""
    smallest = edges.groupBy("record_id").agg(F.min("name").alias("dst"))
    return (edges.join(smallest, "record_id")
            .where(F.col("name") != F.col("dst"))
            .select(F.col("name").alias("src"), "dst")
            .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("src", "dst").unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")) \
        .select("src", F.least("low", "src").alias("low"))
    return (both.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    oriented = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .where(F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (oriented.join(low, "src").where(F.col("dst") != F.col("low"))
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """True when every source has one target and no target is a source,
    checked in one aggregation over the names."""
    ends = links.select(F.col("src").alias("name"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        links.select(F.col("dst").alias("name"), F.lit(0).alias("out"), F.lit(1).alias("inn")))
    per_name = ends.groupBy("name").agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
    broken = per_name.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0)))
    return broken.limit(1).count() == 0


def component_labels(links: DataFrame) -> DataFrame:
    """(src, dst) for every name that is not the smallest of its component:
    dst is that smallest name.  ``links`` are undirected edges."""
    links = materialize(links, "name_components")
    while True:
        links = materialize(_small_star(_large_star(links)), "name_components")
        if _is_star_forest(links):
            return links


def party_name_components(records: DataFrame) -> DataFrame:
    edges = materialize(name_edges(records), "name_edges")
    labels = component_labels(_record_stars(edges))
    per_name = edges.groupBy("name").agg(F.count("*").alias("records"))
    named = per_name.join(labels.withColumnRenamed("src", "name"), "name", "left") \
        .select("name", F.coalesce(F.col("dst"), F.col("name")).alias("component"), "records")
    sizes = named.groupBy("component").agg(F.count("*").alias("size"))
    return named.join(sizes, "component").select("name", "component", "size", "records")
