"""The four processed tables, one per kind of watch list.

Each is one row per hit of that kind, with the columns of the matching
report: the company due-diligence table, the keyword landscape, the
classification landscape and the law-firm profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.status import long_label
from patentlens.functions.text import first_word, title_case
from patentlens.operators.parties import resolve_client, resolve_company, with_client_parties
from patentlens.operators.search import with_keys_in_title
from patentlens.operators.technology import classify_technology
from patentlens.plans.feed import Feed

PRO_SE = "Unknown / Pro Se"
IN_HOUSE_INTERNAL = "In-House Counsel / Internal"

COMPANY_COLUMNS = ["target_company", "pos", "app_number", "patent_number", "filing_date", "raw_status",
                   "law_firm", "attorney_notes", "title", "business_category"]
KEYWORD_COLUMNS = ["keyword", "pos", "technology_category", "company", "app_number", "filing_date", "raw_status",
                   "law_firm", "attorney_notes", "title", "lifecycle_category"]
CPC_COLUMNS = ["cpc_code", "pos", "technology", "company", "law_firm", "filing_date", "raw_status",
               "business_category"]
FIRM_COLUMNS = ["target_firm", "pos", "app_number", "filing_date", "raw_status", "pipeline_status", "title",
                "tech_area", "corporate_client"]


def in_house_by_target(target, firm, notes):
    """Counsel is in-house when the target's first word, lower-cased, occurs in
    the firm or the notes (plain substrings, so ``Valo`` finds ``Avalon``)."""
    fw = F.lower(first_word(target))
    hit = F.contains(F.lower(firm), fw) | F.contains(F.lower(notes), fw)
    return F.when((target != F.lit("Unknown")) & (fw != F.lit("")) & F.coalesce(hit, F.lit(False)),
                  F.lit(IN_HOUSE_INTERNAL)).otherwise(firm)


def company_table(feed: Feed, limit: int | None = None) -> DataFrame:
    rows = feed.hit_rows("company", limit, ["patent_number", "raw_status", "category", "firm", "notes", "title"])
    return rows.select(
        F.col("target").alias("target_company"), "pos",
        F.coalesce("app_number", F.lit("Unknown")).alias("app_number"),
        F.coalesce("patent_number", F.lit("None (Not Granted)")).alias("patent_number"),
        "filing_date",
        F.coalesce("raw_status", F.lit("Unknown")).alias("raw_status"),
        in_house_by_target(F.col("target"), F.col("firm"), F.col("notes")).alias("law_firm"),
        F.col("notes").alias("attorney_notes"),
        F.coalesce("title", F.lit("Unknown")).alias("title"),
        long_label(F.col("category")).alias("business_category"),
    )


def _firm_cased(firm, how):
    return F.when(firm == F.lit(PRO_SE), firm).otherwise(how(firm))


def keyword_table(feed: Feed, limit: int | None = None) -> DataFrame:
    # Companies are resolved before the join, once per record, so that it moves no documents.
    records = resolve_company(with_keys_in_title(feed.corpus, feed.targets))
    rows = feed.hit_rows("keyword", limit, ["raw_status", "category", "firm", "notes", "title", "company"], records)
    return rows.select(
        F.col("target").alias("keyword"), "pos",
        F.coalesce("description", F.lit("Unknown")).alias("technology_category"),
        "company",
        F.coalesce("app_number", F.lit("Unknown")).alias("app_number"),
        "filing_date",
        F.coalesce("raw_status", F.lit("Unknown")).alias("raw_status"),
        _firm_cased(F.col("firm"), title_case).alias("law_firm"),
        F.col("notes").alias("attorney_notes"),
        F.coalesce("title", F.lit("Unknown")).alias("title"),
        long_label(F.col("category")).alias("lifecycle_category"),
    )


def cpc_table(feed: Feed, limit: int | None = None) -> DataFrame:
    rows = feed.hit_rows("cpc", limit, ["raw_status", "category", "owner", "firm"])
    return rows.select(
        F.col("target").alias("cpc_code"), "pos",
        F.coalesce("description", F.lit("Unknown")).alias("technology"),
        F.col("owner").alias("company"),
        _firm_cased(F.col("firm"), F.upper).alias("law_firm"),
        "filing_date",
        F.coalesce("raw_status", F.lit("Unknown")).alias("raw_status"),
        long_label(F.col("category")).alias("business_category"),
    )


def firm_table(feed: Feed, limit: int | None = None) -> DataFrame:
    # Only the party data of a document take part in the join.
    rows = feed.hit_rows("firm", limit, ["raw_status", "category", "title", "t", "md"], with_client_parties(feed.corpus))
    rows = classify_technology(rows, feed.vocabulary)
    rows = resolve_client(rows)
    return rows.select(
        F.col("target").alias("target_firm"), "pos",
        F.coalesce("app_number", F.lit("Unknown")).alias("app_number"),
        "filing_date",
        F.coalesce("raw_status", F.lit("Unknown")).alias("raw_status"),
        F.col("category").alias("pipeline_status"),
        F.coalesce("title", F.lit("Unknown")).alias("title"),
        "tech_area",
        F.col("client").alias("corporate_client"),
    )


TABLES = {"company": company_table, "keyword": keyword_table, "cpc": cpc_table, "firm": firm_table}
