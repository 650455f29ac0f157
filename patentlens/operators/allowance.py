"""How long applications wait for allowance, with pending cases counted right.

An application that is still pending has waited at least until today.  It
belongs to the group at risk up to that day and then leaves it undecided, as in
the product-limit estimate of Kaplan and Meier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.operators.classes import classes
from patentlens.operators.events import ALLOWANCE_CODE, dated_events


def waiting_times(corpus: DataFrame, as_of: dt.date) -> DataFrame:
    """(app_number, category, filing_date, codes, days, allowed): how long each
    application waited, and whether it was allowed then."""
    today = F.lit(as_of)
    events = F.filter(dated_events(F.col("doc")), lambda e: e["day"].between(F.col("filing_date"), today))
    rows = corpus.where(F.col("category").isin("Granted", "Abandoned", "Pending") & (F.col("filing_date") <= today)) \
        .select("app_number", "category", "filing_date", "codes", events.alias("events"))
    allowed_on = F.array_min(F.transform(F.filter("events", lambda e: e["code"] == ALLOWANCE_CODE), lambda e: e["day"]))
    last_seen = F.when(F.col("category") == "Pending", today) \
        .otherwise(F.coalesce(F.array_max(F.transform("events", lambda e: e["day"])), F.col("filing_date")))
    return rows.withColumn("allowed_on", allowed_on).select(
        "app_number", "category", "filing_date", "codes",
        F.date_diff(F.coalesce("allowed_on", last_seen), "filing_date").alias("days"), F.col("allowed_on").isNotNull().alias("allowed"))


def allowance_curves(waits: DataFrame) -> DataFrame:
    """Per class and number of days after which one was allowed: applications
    at risk and allowed, and the share that waits longer.

    Applications are counted per class and day first, so a class of any size
    puts no more than its days in order."""
    per_day = waits.select(F.explode(classes(F.col("codes"))).alias("cpc_class"), "days", "allowed") \
        .groupBy("cpc_class", "days").agg(F.count("*").alias("all"), F.count_if("allowed").alias("allowed"))
    longest_first = Window.partitionBy("cpc_class").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("cpc_class").orderBy("days")
    steps = per_day.withColumn("at_risk", F.sum("all").over(longest_first)).where("allowed > 0")
    return steps.select("cpc_class", "days", "at_risk", "allowed",
                        F.product(1 - F.col("allowed") / F.col("at_risk")).over(shortest_first).alias("pending_share"))


def allowance_forecast(waits: DataFrame, curves: DataFrame, hits: DataFrame, as_of: dt.date, within: int = 365) -> DataFrame:
    """(target_company, app_number, cpc_class, age_days, chance) for each pending
    hit: how likely it is to be allowed ``within`` days from now, given its age
    and the curve of its first class."""
    pending = waits.where((F.col("category") == "Pending") & ~F.col("allowed")) \
        .select("app_number", F.get(classes(F.col("codes")), F.lit(0)).alias("cpc_class"), F.date_diff(F.lit(as_of), "filing_date").alias("age_days")) \
        .where(F.col("cpc_class").isNotNull())
    # Few distinct ages: each is looked up once, whatever the number of applications.
    ages = pending.select("cpc_class", "age_days").distinct()
    asked = ages.select("cpc_class", F.explode(F.array(F.col("age_days"), F.col("age_days") + within)).alias("days")).distinct()
    steps = asked.withColumn("share", F.lit(None).cast("double")).unionByName(
        curves.select("cpc_class", "days", F.col("pending_share").alias("share")))
    # A step counts from its own day on.
    so_far = Window.partitionBy("cpc_class").orderBy("days", F.col("share").isNull())
    share = F.coalesce(F.last("share", ignorenulls=True).over(so_far), F.lit(1.0))
    known = steps.withColumn("at", share).where("share is null").select("cpc_class", "days", "at")
    later = known.select("cpc_class", (F.col("days") - within).alias("age_days"), F.col("at").alias("later"))
    chances = ages.join(known.withColumnRenamed("days", "age_days"), ["cpc_class", "age_days"]).join(later, ["cpc_class", "age_days"]) \
        .select("cpc_class", "age_days", (1 - F.col("later") / F.col("at")).alias("chance"))
    return hits.select(F.col("target").alias("target_company"), "app_number").join(pending, "app_number") \
        .join(chances, ["cpc_class", "age_days"]).select("target_company", "app_number", "cpc_class", "age_days", "chance")
