"""What changed since a search was saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.text import strip_ws

COMPARED = ["category", "owner", "firm"]


def saved_searches(saved_hits: DataFrame) -> DataFrame:
    """(kind, target) of the searches behind the saved hits."""
    return saved_hits.select("kind", strip_ws(F.col("target")).alias("target")).where(~F.col("target").isin("", "Unknown")).distinct()


def compare_with_saved(saved_hits: DataFrame, matches: DataFrame, corpus: DataFrame) -> DataFrame:
    """(kind, target, app_number, change, old_category, new_category) for every
    application that a search found when it was saved or finds now.

    Of an application saved several times, the last row counts.  ``matches``
    holds what the searches find in ``corpus`` today."""
    key = ["kind", "target", "app_number"]
    then = saved_hits.withColumn("target", strip_ws(F.col("target"))).where(~F.col("target").isin("", "Unknown") & F.col("app_number").isNotNull()) \
        .groupBy(*key).agg(F.max_by(F.struct(*COMPARED), F.struct("file_id", "pos")).alias("then"))
    now = matches.select(*key).distinct().join(corpus.select("app_number", F.struct(*COMPARED).alias("now")), "app_number")
    change = F.when(F.col("then").isNull(), "new").when(F.col("now").isNull(), "gone") \
        .when(F.col("then") == F.col("now"), "same").otherwise("changed")
    # Structs with nulls inside are equal if the nulls stand in the same places.
    return then.join(now, key, "full").select(*key, change.alias("change"), F.col("then.category").alias("old_category"),
                                              F.col("now.category").alias("new_category"))
