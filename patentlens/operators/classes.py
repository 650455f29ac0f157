"""The corpus by classification: counts at every level, bursts of filings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.text import code_norm, norm

# Length of a code's beginning that names each level; None: up to the slash, or all of it.
LEVELS = {"section": 1, "class": 3, "subclass": 4, "group": None, "subgroup": None}
FULL_CODE = r"^[A-Z][0-9]{2}[A-Z][0-9]+/[0-9]+$"


def comparable_name(name: Column) -> Column:
    """A party's name as names are compared; null when no party is known."""
    compared = F.trim(norm(name))
    return F.when(~compared.isin("", "unassigned"), compared)


def classes(codes: Column) -> Column:
    """The distinct classes (a letter and two digits) of an application, in
    the order of its codes."""
    starts = F.transform(codes, lambda c: F.substring(code_norm(c), 1, 3))
    return F.array_distinct(F.filter(starts, lambda c: c.rlike("^[A-Z][0-9]{2}$")))


def classification_tree(corpus: DataFrame, as_of: dt.date) -> DataFrame:
    """Applications, grants, recent filings and owners of every section, class,
    subclass, group and subgroup, and of all classified applications.

    An application counts once in each place, however many of its codes lie
    there.  Its places are listed once and all levels are counted in one
    shuffle, after partial sums.  Owners are counted with sketches, whose
    error stays below 5 %."""
    codes = F.filter(F.transform("codes", code_norm), lambda c: c.rlike(FULL_CODE))

    def place(level: str, length: int | None) -> Column:
        def code(c: Column) -> Column:
            return F.substring(c, 1, length) if length else F.substring_index(c, "/", 1) if level == "group" else c
        return F.transform("valid", lambda c: F.struct(F.lit(level).alias("level"), code(c).alias("code")))

    everything = F.array(F.struct(F.lit("all").alias("level"), F.lit("").alias("code")))
    places = F.array_distinct(F.concat(everything, *[place(*level) for level in LEVELS.items()]))
    rows = corpus.select("category", "filing_date", comparable_name(F.col("owner")).alias("owner"), codes.alias("valid")) \
        .where(F.size("valid") > 0).select("category", "filing_date", "owner", F.explode(places).alias("place"))
    return rows.groupBy("place").agg(
        F.count("*").alias("applications"), F.count_if(F.col("category") == "Granted").alias("granted"),
        F.count_if(F.col("filing_date") > F.add_months(F.lit(as_of), -24)).alias("velocity"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("owner", 14)), F.lit(0)).alias("owners_estimate")) \
        .select("place.*", "applications", "granted", "velocity", "owners_estimate")


def filing_bursts(corpus: DataFrame, max_gap: int, min_filings: int) -> DataFrame:
    """Series of applications that an owner filed in one class, each at most
    ``max_gap`` days after the one before.

    Filings are counted per day before they are put in order, so an owner with
    millions of applications is still a few thousand rows."""
    keys = ["owner", "cpc_class"]
    per_day = corpus.where(F.col("filing_date").isNotNull()) \
        .select(comparable_name(F.col("owner")).alias("owner"), F.explode(classes(F.col("codes"))).alias("cpc_class"), "filing_date") \
        .where(F.col("owner").isNotNull()).groupBy(*keys, "filing_date").agg(F.count("*").alias("filed"))
    in_time = Window.partitionBy(*keys).orderBy("filing_date")
    begins = F.coalesce(F.date_diff("filing_date", F.lag("filing_date").over(in_time)) > max_gap, F.lit(True))
    return per_day.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(in_time)) \
        .groupBy(*keys, "burst").agg(F.min("filing_date").alias("first_filed"), F.max("filing_date").alias("last_filed"),
                                     F.sum("filed").alias("applications")) \
        .where(F.col("applications") >= min_filings).drop("burst")
