"""Which version of the watch lists first found each hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.text import strip_ws
from patentlens.operators.search import match_targets
from patentlens.sources.watchlists import UNSEARCHED_LISTS


def usable_edits(watch_edits: DataFrame) -> DataFrame:
    """Edits of searched lists with a trimmed target that is no comment."""
    edits = watch_edits.where(~F.col("list_name").isin(UNSEARCHED_LISTS)).withColumn("target", strip_ws(F.col("target")))
    return edits.where((F.col("target") != "") & ~F.col("target").startswith("#"))


def listed_periods(edits: DataFrame) -> DataFrame:
    """(kind, target, listed): when each target stood on a list, as an array of
    periods; the end is not part of a period, and null if it is still listed."""
    last = edits.groupBy("kind", "target", "edited_at").agg(F.max_by("action", "edit_id").alias("action"))
    until = F.lead("edited_at").over(Window.partitionBy("kind", "target").orderBy("edited_at"))
    return last.withColumn("until", until).where(F.col("action") == "add").groupBy("kind", "target").agg(
        F.collect_list(F.struct(F.col("edited_at").alias("since"), "until")).alias("listed"))


def hits_by_watch_version(watch_edits: DataFrame, app_records: DataFrame, wrapper_records: DataFrame,
                          corpus: DataFrame) -> DataFrame:
    """Per hit: when the application first matched, when a listed target first
    found it, the list version of that moment, and whether the application or
    the target was new.

    Every received record is searched, not only the current ones, because an
    earlier record may have matched first."""
    edits = usable_edits(watch_edits)
    targets = listed_periods(edits)
    matches = match_targets(wrapper_records.where(F.col("app_number").isNotNull()), targets.select("kind", "target"))
    seen = matches.select("kind", "target", "app_number", "record_id") \
        .join(app_records.select("record_id", "received_at"), "record_id") \
        .join(corpus.select("record_id", F.lit(True).alias("current")), "record_id", "left") \
        .groupBy("kind", "target", "app_number") \
        .agg(F.min("received_at").alias("first_seen"), F.max("current").alias("current")).where("current")
    chances = F.filter("listed", lambda p: p["until"].isNull() | (p["until"] > F.col("first_seen")))
    found_at = F.array_min(F.transform(chances, lambda p: F.greatest(p["since"], F.col("first_seen"))))
    found = seen.join(targets, ["kind", "target"]).withColumn("found_at", found_at).where(F.col("found_at").isNotNull())
    versions = edits.agg(F.collect_set("edited_at")).scalar()
    return found.withColumn("versions", versions).select(
        "kind", "target", "app_number", "first_seen", "found_at",
        F.size(F.filter("versions", lambda v: v <= F.col("found_at"))).cast("bigint").alias("version"),
        F.when(F.col("found_at") > F.col("first_seen"), "new target").otherwise("new application").alias("cause"))
