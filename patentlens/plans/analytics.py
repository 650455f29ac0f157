"""Aggregates over the processed tables: portfolio health, counsel of
record, mixes, year-by-status counts, trends, timelines, top-k lists, the
keyword landscape's external-firm views and corpus-wide views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.status import CATEGORY_COLUMNS, column_name_of_long, column_name_of_short
from patentlens.functions.text import first_word
from patentlens.operators.ranking import mix, not_in_ci, top_k

GRANTED_L, PENDING_L, ABANDONED_L = "Enforceable (Granted)", "Pipeline (Active/Pending)", "Abandoned (Wastage)"
IN_HOUSE = "IN-HOUSE COUNSEL"
# First words too generic to mark a firm as the company's own counsel.
GENERIC_FIRST_WORDS = ["THE", "A", "AN", "UNIVERSITY", "BOARD", "TRUSTEES", "REGENTS", "INSTITUTE"]
# Names that stand for "no party known".
UNKNOWN_NAMES = ["UNKNOWN", "NONE"]
# Counsel names that are not an outside law firm.
NOT_EXTERNAL = ["IN-HOUSE COUNSEL", "UNKNOWN", "UNKNOWN / PRO SE", "NONE"]
OTHERS = "Others/Unknown"
MAJOR_SHARE = 0.08


def _cutoff(as_of: dt.date):
    return F.add_months(F.lit(as_of), -24)


def health_aggregates(group: str, category_col: str, labels: tuple[str, str, str], as_of: dt.date):
    granted, pending, abandoned = labels
    cat = F.col(category_col)
    return [
        F.count("*").alias("total"),
        F.count_if(cat == granted).alias("granted"),
        F.count_if(cat == pending).alias("pending"),
        F.count_if(cat == abandoned).alias("abandoned"),
        F.count_if(F.col("filing_date") > _cutoff(as_of)).alias("velocity"),
    ]


def _allowance(df: DataFrame) -> DataFrame:
    resolved = F.col("granted") + F.col("abandoned")
    return df.withColumn("allowance_rate", F.when(resolved > 0, F.col("granted") / resolved * 100.0)
                         .otherwise(F.lit(0.0)))


def portfolio_health(company_rows: DataFrame, as_of: dt.date) -> DataFrame:
    agg = company_rows.groupBy("target_company").agg(
        *health_aggregates("target_company", "business_category", (GRANTED_L, PENDING_L, ABANDONED_L), as_of))
    agg = _allowance(agg)
    for c in ("granted", "pending", "abandoned"):
        agg = agg.withColumn(f"{c}_pct", F.col(c) / F.col("total") * 100.0)
    return agg.select("target_company", "total", "granted", "pending", "abandoned", "granted_pct",
                      "pending_pct", "abandoned_pct", "allowance_rate", "velocity")


def owner_portfolio_health(corpus: DataFrame, as_of: dt.date) -> DataFrame:
    agg = corpus.groupBy("owner").agg(
        *health_aggregates("owner", "category", ("Granted", "Pending", "Abandoned"), as_of))
    return _allowance(agg).select("owner", "total", "granted", "pending", "abandoned", "allowance_rate", "velocity")


def firm_portfolio_health(corpus: DataFrame, as_of: dt.date) -> DataFrame:
    """Per correspondence firm over the whole corpus, as written (the
    sentinels ``Unknown`` and ``Unknown / Pro Se`` included): lifecycle
    counts, allowance rate, filings in the 24 months before ``as_of`` and the
    number of distinct owners it files for.  One grouped aggregate with
    map-side partial counts, so a firm on a third of the corpus costs one
    partial row per map task."""
    agg = corpus.groupBy("firm").agg(
        *health_aggregates("firm", "category", ("Granted", "Pending", "Abandoned"), as_of),
        F.countDistinct("owner").alias("owners"))
    return _allowance(agg).select("firm", "total", "granted", "pending", "abandoned", "allowance_rate",
                                  "velocity", "owners")


def counsel_of_record(company_rows: DataFrame) -> DataFrame:
    """Cases and share per (company, firm), plus the firm's first two
    distinct non-empty notes in hit order.  Notes are reduced to their first
    position before ranking, so no group's notes are gathered whole."""
    counts = company_rows.groupBy("target_company", "law_firm").agg(F.count("*").alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("target_company"))
    rank_w = Window.partitionBy("target_company").orderBy(F.col("cases").desc(), F.col("law_firm").asc())
    counts = counts.withColumn("pct", F.col("cases") / total * 100.0) \
        .withColumn("rank", F.row_number().over(rank_w).cast("int"))
    notes = (
        company_rows.where(F.col("attorney_notes").isNotNull() & (F.col("attorney_notes") != ""))
        .groupBy("target_company", "law_firm", "attorney_notes").agg(F.min("pos").alias("first_pos"))
    )
    w = Window.partitionBy("target_company", "law_firm").orderBy("first_pos")
    firsts = notes.withColumn("n", F.row_number().over(w)).where(F.col("n") <= 2)
    contacts = firsts.groupBy("target_company", "law_firm").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "attorney_notes"))),
                                 lambda s: s["attorney_notes"]), ", ").alias("contacts"))
    out = counts.join(contacts, ["target_company", "law_firm"], "left")
    return out.select("target_company", "law_firm", "cases", "pct",
                      F.coalesce("contacts", F.lit("")).alias("contacts"), "rank")


def status_mix_raw(company_rows: DataFrame) -> DataFrame:
    return mix(company_rows, "target_company", "raw_status", with_pct=False)


def lifecycle_mix(company_rows: DataFrame) -> DataFrame:
    return mix(company_rows, "target_company", "business_category")


def tech_area_mix(firm_rows: DataFrame) -> DataFrame:
    return mix(firm_rows, "target_firm", "tech_area")


def filings_by_year_status(rows: DataFrame, group: str, category_col: str, long_labels: bool) -> DataFrame:
    """Counts per (group, filing year) in each of the five categories,
    always all five columns, zero when absent; undated rows are left out."""
    name = column_name_of_long(F.col(category_col)) if long_labels else column_name_of_short(F.col(category_col))
    dated = rows.where(F.col("filing_date").isNotNull()).withColumn("_c", name)
    agg = dated.groupBy(group, F.year("filing_date").cast("int").alias("year")).agg(
        *[F.count_if(F.col("_c") == c).alias(c) for c in CATEGORY_COLUMNS])
    return agg.select(group, "year", *CATEGORY_COLUMNS)


def filing_trend(cpc_rows: DataFrame) -> DataFrame:
    return (cpc_rows.where(F.col("filing_date").isNotNull())
            .groupBy("cpc_code", F.year("filing_date").cast("int").alias("year"))
            .agg(F.count("*").alias("count")))


def counsel_timeline(company_rows: DataFrame) -> DataFrame:
    return company_rows.groupBy("target_company", "law_firm").agg(
        F.min("filing_date").alias("first_filed"), F.max("filing_date").alias("last_filed"),
        F.count("*").alias("cases"))


def filing_date_quantiles(company_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and median of filing dates per company; each is
    one of the company's dates, with rank error at most 1/accuracy."""
    q = F.percentile_approx("filing_date", [0.1, 0.5, 0.9], accuracy)
    agg = company_rows.where(F.col("filing_date").isNotNull()).groupBy("target_company").agg(
        F.count("*").alias("dated"), q.alias("q"))
    return agg.select("target_company", "dated", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def top_companies_cpc(cpc_rows: DataFrame, k: int = 10) -> DataFrame:
    return top_k(cpc_rows, "cpc_code", "company", k, keep=not_in_ci(F.col("company"), ["UNASSIGNED"]))


def top_firms_cpc(cpc_rows: DataFrame, k: int = 10) -> DataFrame:
    return top_k(cpc_rows, "cpc_code", "law_firm", k)


def top_firms_company(company_rows: DataFrame, k: int = 5) -> DataFrame:
    return top_k(company_rows, "target_company", "law_firm", k)


def top_companies_keyword(keyword_rows: DataFrame, k: int = 5) -> DataFrame:
    return top_k(keyword_rows, "keyword", "company", k, keep=not_in_ci(F.col("company"), UNKNOWN_NAMES))


def top_clients_firm(firm_rows: DataFrame, k: int = 7) -> DataFrame:
    return top_k(firm_rows, "target_firm", "corporate_client", k,
                 keep=not_in_ci(F.col("corporate_client"), UNKNOWN_NAMES))


# ---------------------------------------------------------------------------
# Keyword landscape: in-house relabelling and the external-firm views
# ---------------------------------------------------------------------------

def in_house_by_company(keyword_rows: DataFrame) -> DataFrame:
    """Relabel counsel as ``IN-HOUSE COUNSEL`` when the firm carries the
    resolved company's distinctive first word (commas and full stops
    removed, longer than two characters, not a generic word)."""
    company = F.upper(F.col("company"))
    word = F.translate(first_word(company), ",.", "")
    firm_up = F.upper(F.col("law_firm"))
    applies = (
        company.isNotNull() & (F.trim(company) != "") & (company != "UNKNOWN")
        & (F.length(word) > 2) & ~word.isin(GENERIC_FIRST_WORDS)
        & F.coalesce(F.contains(firm_up, word), F.lit(False))
    )
    return keyword_rows.select(
        "keyword", "pos", "company", F.col("law_firm").alias("original_firm"),
        F.when(F.col("law_firm").isNull(), F.lit(None).cast("string"))
        .when(applies, F.lit(IN_HOUSE)).otherwise(F.col("law_firm")).alias("law_firm"),
        "lifecycle_category", "filing_date",
    )


def top_external_firms(in_house: DataFrame, k: int = 5) -> DataFrame:
    return top_k(in_house, "keyword", "law_firm", k, keep=not_in_ci(F.col("law_firm"), NOT_EXTERNAL))


def top_firm_cases(in_house: DataFrame, k: int = 5) -> DataFrame:
    """Rows handled by the keyword's top ``k`` external firms, with the
    firm's rank.  The top list holds at most k rows per keyword; adaptive
    execution broadcasts it once its measured size is under the threshold,
    and keeps a shuffle join otherwise."""
    top = top_external_firms(in_house, k).select("keyword", "law_firm", F.col("rank").alias("firm_rank"))
    return in_house.join(top, ["keyword", "law_firm"]).select(
        "keyword", "pos", "law_firm", "firm_rank", "lifecycle_category", "filing_date", "company")


def firm_status_matrix(cases: DataFrame) -> DataFrame:
    name = column_name_of_long(F.col("lifecycle_category"))
    agg = cases.withColumn("_c", name).groupBy("keyword", "law_firm", "firm_rank").agg(
        *[F.count_if(F.col("_c") == c).alias(c) for c in CATEGORY_COLUMNS])
    return agg.select("keyword", "law_firm", "firm_rank", *CATEGORY_COLUMNS)


def firm_client_breakdown(cases: DataFrame, clients: int = 3) -> DataFrame:
    """Stacked segments per top firm: its top known clients, then the rest.

    Each segment has its running offset and a flag for a share of at least
    8% of the firm's rows.  Client counts are aggregated first, so the
    window only ever sees one row per (firm, client).
    """
    keys = ["keyword", "law_firm", "firm_rank"]
    totals = cases.groupBy(*keys).agg(F.count("*").alias("firm_rows"))
    known = cases.where(not_in_ci(F.col("company"), UNKNOWN_NAMES))
    per_client = known.groupBy(*keys, "company").agg(F.count("*").alias("count"))
    w = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col("company").asc())
    top = per_client.withColumn("segment_no", F.row_number().over(w).cast("int")).where(F.col("segment_no") <= clients)
    top_sum = top.groupBy(*keys).agg(F.sum("count").alias("top_rows"), F.max("segment_no").alias("n_top"))
    rest = totals.join(top_sum, keys, "left").select(
        *keys, (F.coalesce("n_top", F.lit(0)) + 1).cast("int").alias("segment_no"), F.lit(OTHERS).alias("segment"),
        (F.col("firm_rows") - F.coalesce("top_rows", F.lit(0))).alias("count"))
    rest = rest.where(F.col("count") > 0)
    segs = top.select(*keys, "segment_no", F.col("company").alias("segment"), "count").unionByName(rest)
    segs = segs.join(totals, keys)
    before = Window.partitionBy(*keys).orderBy("segment_no").rowsBetween(Window.unboundedPreceding, -1)
    return segs.select(
        *keys, "segment_no", "segment", "count",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"),
        (F.col("count") >= F.col("firm_rows") * MAJOR_SHARE).alias("major"),
    )


# ---------------------------------------------------------------------------
# Corpus-wide views
# ---------------------------------------------------------------------------

def firm_client_pairs(corpus_with_client: DataFrame) -> DataFrame:
    return corpus_with_client.groupBy("firm", "client").agg(
        F.count("*").alias("applications"), F.min("filing_date").alias("first_filed"),
        F.max("filing_date").alias("last_filed"))


def company_firm_overlap(hits: DataFrame) -> DataFrame:
    """(company target, firm target) pairs sharing applications.  Both sides
    are first reduced to distinct (target, app number) pairs, so an
    application found many times is joined once."""
    def side(kind, name):
        return (hits.where((F.col("kind") == kind) & F.col("app_number").isNotNull())
                .groupBy(F.col("target").alias(name), "app_number").agg(F.max("filing_date").alias(f"{name}_date")))
    comp, firm = side("company", "company_target"), side("firm", "firm_target")
    pairs = comp.join(firm, "app_number")
    return pairs.groupBy("company_target", "firm_target").agg(
        F.count("app_number").alias("shared"),
        F.max(F.coalesce("company_target_date", "firm_target_date")).alias("newest"))
