"""Who was in charge when: counsel at each rejection, firms that served two
companies at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.text import norm
from patentlens.operators.events import REJECTION_CODES, dated_events, latest_event

NOT_A_FIRM = ["Unknown", "Unknown / Pro Se", "In-House Counsel / Internal"]


def counsel_at_rejection(corpus: DataFrame, periods: DataFrame) -> DataFrame:
    """The firm in charge at the end of the day of each rejection.

    The rejections and the dated ``periods`` of each application are merged in
    time order, and the last firm seen is carried forward; no rejection is
    compared with more than one period.  ``observed`` is false for rejections
    older than the first record, which take its firm."""
    rejections = corpus.select("app_number", F.explode(dated_events(F.col("doc"))).alias("event")) \
        .where(F.col("event.code").isin(REJECTION_CODES)).distinct()
    # Period 0 stands before a period that begins at the very end of the day.
    timeline = rejections.select("app_number", F.date_add("event.day", 1).cast("timestamp").alias("at"), F.lit(0).alias("period"),
                                 "event", F.lit(None).cast("string").alias("firm")).unionByName(
        periods.select("app_number", F.col("valid_from").alias("at"), "period",
                       F.lit(None).cast(rejections.schema["event"].dataType).alias("event"), "firm"))
    so_far = Window.partitionBy("app_number").orderBy("at", "period")
    ever = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = timeline.withColumn("seen", F.last("firm", ignorenulls=True).over(so_far)) \
        .withColumn("first", F.first("firm", ignorenulls=True).over(ever)).where("event is not null")
    return found.select("app_number", F.col("event.day").alias("rejected_on"), F.col("event.code").alias("event_code"),
                        F.coalesce("seen", "first").alias("firm"), F.col("seen").isNotNull().alias("observed"))


def counsel_conflicts(company_rows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Firms that had running cases of two watched companies on the same day.

    A case runs from its filing to its latest event.  Cases are first merged
    into periods without gaps, per firm, company and the set of companies that
    share the application (such an application is no conflict between these).
    What is left is small, however many cases a firm has, and one sweep over
    the days on which something begins or ends finds the shared ones."""
    rows = company_rows.select("target_company", "app_number", "filing_date", "law_firm")
    sharing = rows.groupBy("app_number").agg(F.sort_array(F.collect_set("target_company")).alias("sharing"))  # at most the watch list
    last = corpus.select("app_number", latest_event(F.col("doc")).alias("last"))
    cases = rows.where(F.col("filing_date").isNotNull() & ~F.col("law_firm").isin(NOT_A_FIRM)) \
        .withColumn("firm", F.trim(norm(F.col("law_firm")))).where("firm <> ''").join(sharing, "app_number").join(last, "app_number")
    keys = ["firm", "target_company", "sharing"]
    by_start = cases.groupBy(*keys, F.col("filing_date").alias("begin")) \
        .agg(F.max(F.greatest("filing_date", "last")).alias("end"))
    in_time = Window.partitionBy(*keys).orderBy("begin")
    before = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    periods = by_start.withColumn("new", F.coalesce(F.col("begin") > F.date_add(before, 1), F.lit(True)).cast("int")) \
        .withColumn("period", F.sum("new").over(in_time)).groupBy(*keys, "period") \
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))

    companies = periods.select("firm", F.col("target_company").alias("other")).distinct()
    sides = periods.join(companies, "firm").where((F.col("other") != F.col("target_company")) & ~F.array_contains("sharing", F.col("other")))
    first = F.col("target_company") < F.col("other")
    changes = sides.select(
        "firm", F.least("target_company", "other").alias("company_a"), F.greatest("target_company", "other").alias("company_b"), first.alias("is_a"),
        F.explode(F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("change")),
                          F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change")))).alias("at"))
    pair = ["firm", "company_a", "company_b"]
    days = changes.groupBy(*pair, "at.day").agg(F.sum(F.when(F.col("is_a"), F.col("at.change")).otherwise(0)).alias("a"),
                                                F.sum(F.when(~F.col("is_a"), F.col("at.change")).otherwise(0)).alias("b"))
    by_day = Window.partitionBy(*pair).orderBy("day")
    shared = days.select(*pair, "day", F.sum("a").over(by_day).alias("a"), F.sum("b").over(by_day).alias("b"),
                         F.lead("day").over(by_day).alias("until")).where("a > 0 and b > 0")
    return shared.groupBy(*pair).agg(F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"),
                                     F.sum(F.date_diff("until", "day")).alias("shared_days")) \
        .withColumnRenamed("firm", "law_firm")
