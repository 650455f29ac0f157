"""The current-state corpus: one row per application number, from its newest
wrapper record.

Picking the newest record is an aggregation keyed by application number with
``max_by`` over ``(received_at, record_id)``.  Rows that carry whole documents
are first dealt out by application: few of them share one, so a partial step
before the shuffle would sort (and spill) all documents to drop hardly any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.operators.records import wrapper_records

CURRENT_COLUMNS = ["app_number", "record_id", "received_at", "raw_status", "category",
                   "filing_date", "owner", "firm", "title", "versions"]


def newest_per_app(records: DataFrame, payload: list[str]) -> DataFrame:
    """Keep, per non-null app number, the record with the latest received_at
    (ties to the larger record_id); ``versions`` counts all its records."""
    order = F.struct("received_at", "record_id")
    body = F.struct(*[F.col(c) for c in ["record_id", "received_at", *payload]])
    agg = (
        records.where(F.col("app_number").isNotNull())
        .groupBy("app_number")
        .agg(F.max_by(body, order).alias("_w"), F.count("*").alias("versions"))
    )
    return agg.select("app_number", "_w.*", "versions")


def corpus(app_records: DataFrame, search_pages: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The corpus every search works on.  ``payload`` lists the wrapper
    columns to keep (see :func:`wrapper_records`)."""
    cols = payload or ["raw_status", "category", "filing_date", "owner", "firm", "title"]
    records = wrapper_records(app_records, search_pages).select("app_number", "record_id", "received_at", *cols)
    return newest_per_app(records.where(F.col("app_number").isNotNull()).repartition("app_number"), cols)


def merge_new_records(current: DataFrame, new_wrapper_records: DataFrame,
                      payload: list[str] | None = None) -> DataFrame:
    """Fold newly received wrapper records into a stored current-state table.

    Picking the newest record and counting versions are both associative, so
    the newest new record of each application competes with its stored row
    in one more ``max_by`` aggregate, and the version counts add up.  A
    daily refresh therefore reads the stored table and the day's records,
    never the whole history.  The new records must not already be part of
    ``current`` (their versions would count twice)."""
    cols = payload or ["raw_status", "category", "filing_date", "owner", "firm", "title"]
    incoming = newest_per_app(new_wrapper_records, cols)
    both = current.select("app_number", "record_id", "received_at", *cols, "versions").unionByName(incoming) \
        .repartition("app_number")
    order = F.struct("received_at", "record_id")
    body = F.struct(*[F.col(c) for c in ["record_id", "received_at", *cols]])
    agg = both.groupBy("app_number").agg(F.max_by(body, order).alias("_w"), F.sum("versions").alias("versions"))
    return agg.select("app_number", "_w.*", "versions")


def refresh_corpus(current: DataFrame, new_app_records: DataFrame, search_pages: DataFrame,
                   payload: list[str] | None = None) -> DataFrame:
    """:func:`merge_new_records` on raw records: parse and validate the new
    records, then fold their newest version per application into ``current``."""
    return merge_new_records(current, wrapper_records(new_app_records, search_pages), payload)


def current_applications(app_records: DataFrame, search_pages: DataFrame) -> DataFrame:
    return corpus(app_records, search_pages).select(*CURRENT_COLUMNS)
