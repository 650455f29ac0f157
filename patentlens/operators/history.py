"""What became of applications over time: periods of unchanged status, owner
and counsel, and the record of each examiner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.dates import parse_feed_date
from patentlens.functions.jsontext import json_array_elements
from patentlens.functions.status import category
from patentlens.functions.text import strip_ws
from patentlens.operators.events import REJECTION_CODES
from patentlens.operators.numbering import (HOT_GROUP_ROWS, number_spread_groups, number_within_groups,
                                            split_hot_groups)

PERIOD_COLUMNS = ["app_number", "period", "raw_status", "category", "owner", "firm", "valid_from", "valid_to", "records"]


def application_history(wrapper_records: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """One row per period in which an application's records agree on raw
    status, owner and firm.

    Records are ordered by arrival, then record id.  A period lasts until the
    next one begins; a value that returns after a change begins a new period.
    Applications with more than ``hot_rows`` records are spread over tasks."""
    records = wrapper_records.where(F.col("app_number").isNotNull()).select(
        "app_number", "record_id", "received_at", F.struct("raw_status", "owner", "firm").alias("state"))
    ordinary, hot = split_hot_groups(records, ["app_number"], hot_rows)
    periods = _periods_by_window(ordinary)
    if hot is not None:
        periods = periods.unionByName(_periods_by_join(hot))
    return periods.select("*", "state.*").withColumn("category", category(F.col("raw_status"))).select(*PERIOD_COLUMNS)


def _periods_by_window(records: DataFrame) -> DataFrame:
    """(app_number, period, state, valid_from, valid_to, records); all steps
    share one partitioning by application."""
    arrival = Window.partitionBy("app_number").orderBy("received_at", "record_id")
    begins = ~F.col("state").eqNullSafe(F.lag("state").over(arrival))
    periods = records.withColumn("begins", begins.cast("int")) \
        .withColumn("period", F.sum("begins").over(arrival).cast("int")) \
        .groupBy("app_number", "period").agg(F.first("state").alias("state"), F.min("received_at").alias("valid_from"),
                                             F.count("*").alias("records"))
    following = F.lead("valid_from").over(Window.partitionBy("app_number").orderBy("period"))
    return periods.withColumn("valid_to", following)


def _periods_by_join(records: DataFrame) -> DataFrame:
    """The same for applications too large for one task: neighbours meet by
    (application, position)."""
    numbered = number_spread_groups(records, ["app_number"], [F.col("received_at"), F.col("record_id")], "place")
    before = numbered.select("app_number", (F.col("place") + 1).alias("place"), F.col("state").alias("before"))
    begins = numbered.join(before, ["app_number", "place"], "left").where(~F.col("state").eqNullSafe(F.col("before")))
    begins = number_within_groups(begins.drop("before"), ["app_number"], [F.col("place")], "period")
    following = begins.select("app_number", (F.col("period") - 1).alias("period"), F.col("place").alias("end"),
                              F.col("received_at").alias("valid_to"))
    sizes = records.groupBy("app_number").agg(F.count("*").alias("size"))
    return begins.join(following, ["app_number", "period"], "left").join(F.broadcast(sizes), "app_number").select(
        "app_number", (F.col("period") + 1).alias("period"), "state", F.col("received_at").alias("valid_from"),
        "valid_to", (F.coalesce("end", "size") - F.col("place")).alias("records"))


def examiner_statistics(corpus: DataFrame) -> DataFrame:
    """Per examiner: applications, outcomes, rejections per application and the
    median days from filing to the first rejection.

    Days are whole numbers in a narrow range, so the exact median of the
    busiest examiner needs little memory."""
    doc = F.from_json("doc", "applicationMetaData string, eventDataBag string")
    examiner = F.upper(strip_ws(F.from_json(doc["applicationMetaData"], "examinerNameText string")["examinerNameText"]))
    events = F.transform(json_array_elements(doc["eventDataBag"]),
                         lambda e: F.from_json(e, "eventCode string, eventDate string"))
    rejections = F.filter(events, lambda e: e["eventCode"].isin(REJECTION_CODES))
    rows = corpus.select("category", "filing_date", examiner.alias("examiner"), rejections.alias("rejections")) \
        .where(F.col("examiner") != "")
    first_rejection = F.array_min(F.transform("rejections", lambda e: parse_feed_date(e["eventDate"])))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole * 100).otherwise(F.lit(0.0))

    counts = rows.groupBy("examiner").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("category") == "Granted").alias("granted"),
        F.count_if(F.col("category") == "Abandoned").alias("abandoned"),
        F.sum(F.coalesce(F.size("rejections"), F.lit(0))).alias("rejections"),
        F.median(F.date_diff(first_rejection, "filing_date")).alias("median_days_to_rejection"))
    return counts.select(
        "examiner", "total", "granted", "abandoned",
        share(F.col("granted"), F.col("granted") + F.col("abandoned")).alias("allowance_rate"),
        (F.col("rejections") / F.col("total")).alias("rejections_per_application"), "median_days_to_rejection")
