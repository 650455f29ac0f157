"""Audits of the raw feed: data-quality counts per envelope, applications
received more than once, and lifecycle changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.dates import parse_feed_date
from patentlens.operators import records as R
from patentlens.operators.numbering import HOT_GROUP_ROWS, number_spread_groups, split_hot_groups
from patentlens.session import materialize


def ingest_quality_report(app_records: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per envelope: records, bad JSON, missing app numbers, unparsable and
    missing filing dates, missing statuses, and repeated app numbers."""
    recs = R.parsed_records(app_records, search_pages)
    md = F.from_json(F.col("t.applicationMetaData"), "filingDate string, applicationStatusDescriptionText string")
    recs = recs.withColumn("md", md).withColumn("app_number", F.col("t.applicationNumberText"))
    good = F.col("valid")
    wrapper = good & (F.col("envelope") == R.WRAPPER)
    fd = F.col("md.filingDate")
    # Counted per app number and envelope first: at most a few rows per app
    # number are left to be compared, also for the many without one.
    per_app = recs.groupBy("app_number", "envelope").agg(
        F.count("*").alias("records"),
        F.count_if(~good).alias("bad_json"),
        F.count_if(good & F.col("app_number").isNull()).alias("no_app_number"),
        F.count_if(wrapper & fd.isNotNull() & (fd != "") & parse_feed_date(fd).isNull()).alias("bad_date"),
        F.count_if(wrapper & (fd.isNull() | (fd == ""))).alias("no_date"),
        F.count_if(wrapper & F.col("md.applicationStatusDescriptionText").isNull()).alias("no_status"),
        F.count_if(good & F.col("app_number").isNotNull()).alias("good"),
    )
    in_feed = F.sum("good").over(Window.partitionBy("app_number"))
    per_app = per_app.withColumn("repeated", F.when(in_feed >= 2, F.col("good")).otherwise(0))
    totals = ["records", "bad_json", "no_app_number", "bad_date", "no_date", "no_status", "repeated"]
    return per_app.where(F.col("envelope").isNotNull()).groupBy("envelope").agg(*[F.sum(c).alias(c) for c in totals])


def repeated_applications(app_records: DataFrame, search_pages: DataFrame) -> DataFrame:
    """App numbers on two or more good records: copies, distinct documents
    (compared as parsed JSON, so key order and spacing do not matter), page
    kinds, and first and last arrival."""
    recs = R.parsed_records(app_records, search_pages).where("valid")
    recs = recs.withColumn("app_number", F.col("t.applicationNumberText")).where(F.col("app_number").isNotNull())
    # A variant stores object fields sorted by key, so its JSON text is a
    # canonical form of the parsed value; the digest keeps the shuffle small.
    canon = F.sha2(F.coalesce(F.to_json(F.try_parse_json("doc")), F.col("doc")), 256)
    agg = recs.groupBy("app_number").agg(
        F.count("*").alias("copies"),
        F.countDistinct(canon).alias("distinct_docs"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return agg.where(F.col("copies") >= 2)


def status_changes(app_records: DataFrame, search_pages: DataFrame,
                   hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Applications whose lifecycle category changed between fetches:
    app_number, first_category, first_at, last_category, last_at, changes."""
    recs = R.wrapper_records(app_records, search_pages)
    return changes_between_fetches(recs, "category", hot_rows) \
        .withColumnRenamed("first_value", "first_category").withColumnRenamed("last_value", "last_category")


def counsel_changes(app_records: DataFrame, search_pages: DataFrame,
                    hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Applications whose counsel of record (the first correspondence line,
    as written) changed between fetches: app_number, first_firm, first_at,
    last_firm, last_at, changes."""
    recs = R.wrapper_records(app_records, search_pages)
    return changes_between_fetches(recs, "firm", hot_rows) \
        .withColumnRenamed("first_value", "first_firm").withColumnRenamed("last_value", "last_firm")


def changes_between_fetches(recs: DataFrame, value_col: str, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Per app number whose records do not all share one ``value_col``: the
    first and last value and arrival time, and how many consecutive records
    (in arrival order, ties to the record id) differ.

    Each record is compared with its predecessor.  For an ordinary
    application that is a ``lag`` window, and the per-application aggregate
    reuses the window's partitioning.  An application fetched more than
    ``hot_rows`` times would make that window one task, so its records are
    numbered with the skew-safe numbering instead and joined to their
    predecessors on (app number, position), spread over many tasks.
    """
    recs = recs.where(F.col("app_number").isNotNull()) \
        .select("app_number", "record_id", "received_at", F.col(value_col).alias("value"))
    # Written once: counting the group sizes would otherwise parse the feed again.
    recs = materialize(recs, "fetches")
    arrival = [F.col("received_at").asc(), F.col("record_id").asc()]
    cold, hot = split_hot_groups(recs, ["app_number"], hot_rows)
    w = Window.partitionBy("app_number").orderBy(*arrival)
    out = _change_summary(cold.withColumn("prev_value", F.lag("value").over(w)))
    if hot is not None:
        numbered = number_spread_groups(hot, ["app_number"], arrival, pos_col="seq")
        prev = numbered.select("app_number", (F.col("seq") + 1).alias("seq"), F.col("value").alias("prev_value"))
        out = out.unionByName(_change_summary(numbered.join(prev, ["app_number", "seq"], "left")))
    return out


def _change_summary(paired: DataFrame) -> DataFrame:
    """Per app number from records carrying their predecessor's value: first
    and last value and time, and the count of changes; only app numbers with
    more than one value."""
    order = F.struct("received_at", "record_id")
    agg = paired.groupBy("app_number").agg(
        F.min_by("value", order).alias("first_value"),
        F.min("received_at").alias("first_at"),
        F.max_by("value", order).alias("last_value"),
        F.max("received_at").alias("last_at"),
        F.count_if(F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col("value"))).alias("changes"),
        F.countDistinct("value").alias("_n_values"),
    )
    return agg.where(F.col("_n_values") > 1).drop("_n_values")


def approx_distinct_apps_by_firm(app_records: DataFrame, search_pages: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per correspondence firm, an estimate of its distinct applications and
    its exact record count, over all good wrapper records.

    The sketch has up to 2 ** ``log_buckets`` buckets (14 give a standard
    error below 1 %) and stays small for the many firms with few applications."""
    recs = R.wrapper_records(app_records, search_pages).where(F.col("app_number").isNotNull())
    return recs.groupBy("firm").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("app_number", F.lit(log_buckets))).alias("apps_estimate"),
        F.count("*").alias("records"))
