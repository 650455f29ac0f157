"""Job entry points.  Each takes a session and the folder holding the feed
tables (plus optional parameters) and returns a DataFrame; nothing is
collected to the driver.  These are the functions a scheduler or notebook
calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from patentlens.functions.status import long_label
from patentlens.operators import allowance as AL
from patentlens.operators import classes as CL
from patentlens.operators import corpus as C
from patentlens.operators import counsel as CO
from patentlens.operators import history as H
from patentlens.operators import parties as PT
from patentlens.operators import records as R
from patentlens.operators import technology as T
from patentlens.operators.components import name_edges
from patentlens.operators.name_typos import similar_names
from patentlens.operators.next_clients import likely_next_clients as clients_near_firms
from patentlens.operators.numbering import number_within_groups
from patentlens.operators.prior_art import prior_art_candidates as similar_earlier_applications
from patentlens.operators.saved_searches import compare_with_saved, saved_searches
from patentlens.operators.search import match_targets
from patentlens.operators.watch_versions import hits_by_watch_version as first_finds
from patentlens.plans import analytics as A
from patentlens.plans import dashboards as D
from patentlens.plans import pipelines as P
from patentlens.plans import refresh as V
from patentlens.plans import reports as RP
from patentlens.plans.feed import DEFAULT_AS_OF, SEARCH_LIMITS, Feed
from patentlens.session import materialize, output_dir, unsorted_partitions
from patentlens.sources import saved_files as SF
from patentlens.sources import sinks as S
from patentlens.sources import watchlists as W
from patentlens.sources.raw import read_table

# Records received from here on are new to the stored tables' last version.
DEFAULT_SINCE = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)

FEED = ("app_records", "search_pages", "watch_targets", "tech_terms")


def _publish(feed: Feed, job: str, out_dir: str | None, write, tables=FEED) -> str:
    """The folder with the job's files for this version of the feed."""
    return S.publish(feed.spark, out_dir or output_dir(feed.spark, job), feed.version(*tables), write)


# ---------------------------------------------------------------------------
# Ingest and corpus
# ---------------------------------------------------------------------------


def ingest_applications(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The typed applications table.  One pass over the feed writes it and the
    quarantine of bad records side by side (``accepted=true`` and ``=false``)."""
    feed = Feed(spark, folder)
    rows = R.unwrapped_records(R.parsed_records(feed.raw.app_records, feed.raw.search_pages))
    # Two folders need no sorting of whole documents.
    with unsorted_partitions(spark, 2):
        run = _publish(feed, "applications", out_dir, lambda run: rows.withColumn(
            "accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(run), FEED[:2])
    written = spark.read.schema(StructType([*rows.schema, StructField("accepted", BooleanType())])).parquet(run)
    return written.where("accepted").select(*R.APPLICATION_COLUMNS)


def stored_tables_refresh(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE,
                          out_dir: str | None = None) -> DataFrame:
    """Store the hits and per-target tables of the records received before
    ``since``, refresh them with the later records for changed applications
    only, and return the hits that changed.  A second call on the same feed
    writes nothing."""
    feed = Feed(spark, folder)
    base = out_dir or output_dir(spark, "table_versions")
    version = f"{feed.version(*FEED)}-{since:%Y%m%dT%H%M%S}"
    records, cut = feed.raw.app_records, F.lit(since)
    last = S.publish(spark, f"{base}/last", version, lambda run: V.write_full_version(
        feed, records.where(F.col("received_at") < cut), run))
    refreshed = S.publish(spark, f"{base}/refreshed", version, lambda run: V.write_refresh(
        feed, [last], records.where(F.col("received_at") >= cut), run))
    return spark.read.parquet(f"{refreshed}/changes")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Received records that are not JSON objects, with the reason."""
    raw = Feed(spark, folder).raw
    return R.ingest(R.parsed_records(raw.app_records, raw.search_pages))[1]


def current_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state table: the stored corpus (one row per app number,
    from its newest wrapper record) with the columns of the state table."""
    return Feed(spark, folder).corpus.select(*C.CURRENT_COLUMNS)


def read_watch_targets(spark: SparkSession, folder: str) -> DataFrame:
    return Feed(spark, folder).targets


def firm_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    return W.firm_match_keys(Feed(spark, folder).raw.watch_targets)


def hits_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Hits as the search service returned them: per (kind, target, page),
    the last successful attempt's records, numbered by page and position."""
    feed = Feed(spark, folder)
    pages = feed.raw.search_pages.where(F.col("kind").isin("company", "keyword", "cpc", "firm")
                                        & (F.col("status_code") == 200))
    kept = pages.groupBy("kind", "target", "page_no").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    recs = feed.raw.app_records.join(kept, "page_id")
    t = R.parse_top(F.col("doc"))
    recs = recs.withColumn("t", t).where(R.is_json_object(F.col("t"), F.col("doc")))
    md = F.from_json(F.col("t.applicationMetaData"), "filingDate string")
    from patentlens.functions.dates import parse_feed_date
    return recs.select(
        "kind", "target", (F.col("page_no") * 100 + F.col("pos")).cast("int").alias("pos"), "record_id",
        F.col("t.applicationNumberText").alias("app_number"), parse_feed_date(md["filingDate"]).alias("filing_date"))


# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------


def search_all_targets(spark: SparkSession, folder: str) -> DataFrame:
    return Feed(spark, folder).hits()


def _search_kind(spark, folder, kind, limit):
    return Feed(spark, folder).hits([kind], limit).drop("kind")


def search_company(spark: SparkSession, folder: str, limit: int = SEARCH_LIMITS["company"]) -> DataFrame:
    return _search_kind(spark, folder, "company", limit)


def search_keyword(spark: SparkSession, folder: str, limit: int = SEARCH_LIMITS["keyword"]) -> DataFrame:
    return _search_kind(spark, folder, "keyword", limit)


def search_cpc(spark: SparkSession, folder: str, limit: int = SEARCH_LIMITS["cpc"]) -> DataFrame:
    return _search_kind(spark, folder, "cpc", limit)


def search_firm(spark: SparkSession, folder: str, limit: int = SEARCH_LIMITS["firm"]) -> DataFrame:
    return _search_kind(spark, folder, "firm", limit)


def newest_per_target(spark: SparkSession, folder: str, limit: int | None = 100) -> DataFrame:
    return Feed(spark, folder).hits(None, limit).select("kind", "target", "pos", "app_number", "filing_date")


def _code_candidates(spark, folder):
    raw = Feed(spark, folder).raw
    apps, _ = R.ingest(R.parsed_records(raw.app_records, raw.search_pages))
    ds = F.when(F.col("envelope") == R.WRAPPER,
                F.when(F.col("patent_number").isNotNull(), F.lit("grants")).otherwise(F.lit("publications"))) \
        .otherwise(F.col("dataset"))
    from patentlens.functions.text import code_norm
    return apps.withColumn("dataset", ds).withColumn(
        "code_norms", F.transform("cpc_codes", lambda c: code_norm(c)))


def search_cpc_year(spark: SparkSession, folder: str, prefix: str = "G06F", year: int | None = None,
                    dataset: str = "grants", limit: int = 5) -> DataFrame:
    """Documents of a classification class within a dataset (and optionally
    one publication year): the first ``limit`` newest, and the total count."""
    from patentlens.functions.text import code_norm
    cand = _code_candidates(spark, folder)
    p = code_norm(F.lit(prefix))
    cond = (F.col("dataset") == dataset) & F.exists("code_norms", lambda c: c.startswith(p))
    if year is not None:
        cond = cond & (F.year("publication_date") == year)
    matches = cand.where(cond).select("dataset", "patent_number", "app_number", "title",
                                      "publication_date").distinct()
    order = [F.col("publication_date").desc_nulls_last(), F.col("patent_number").asc_nulls_last(),
             F.col("app_number").asc_nulls_last(), F.col("title").asc_nulls_last()]
    return _first_with_count(matches, order, limit).select(
        "rank", "patent_number", "app_number", "title", "publication_date", "match_count")


def _first_with_count(matches: DataFrame, order, limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` numbered from 1, each with the
    number of all rows.  All rows share one dataset value, so the window's
    partition is that value; its per-partition limit runs before the shuffle
    and the count is a partial aggregate, so neither gathers the matches."""
    ranked = number_within_groups(matches, ["dataset"], order, pos_col="rank", limit=limit)
    ranked = ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))
    total = matches.groupBy("dataset").agg(F.count("*").alias("match_count"))
    return ranked.join(total, "dataset")


def search_cpc_subgroup(spark: SparkSession, folder: str, subgroup: str = "G06F 16/00", limit: int = 5) -> DataFrame:
    """Granted patents with one exact subgroup: the newest ``limit`` with
    their codes, and the number of matching patents."""
    from patentlens.functions.text import code_norm
    cand = _code_candidates(spark, folder).where((F.col("dataset") == "grants") & F.col("patent_number").isNotNull())
    target = code_norm(F.lit(subgroup))
    matches = cand.where(F.exists("code_norms", lambda c: c == target))
    # The dataset column stays a column (not a literal), so the count joins
    # back on it as an equi-join rather than a cross join.
    latest = matches.groupBy("dataset", "patent_number").agg(F.max_by(
        F.struct("title", "publication_date", "cpc_codes"), F.struct("received_at", "record_id")).alias("r"))
    latest = latest.select("dataset", "patent_number", "r.title", "r.publication_date",
                           F.filter("r.cpc_codes", lambda c: c.isNotNull() & (c != "")).alias("codes"))
    order = [F.col("publication_date").desc_nulls_last(), F.col("patent_number").asc()]
    return _first_with_count(latest, order, limit).select(
        "rank", "patent_number", "title", "publication_date", "codes", "match_count")


# ---------------------------------------------------------------------------
# The four pipelines
# ---------------------------------------------------------------------------


def _pipeline(spark, folder, kind, out_dir, dashboard, reports=None) -> DataFrame:
    """The table of one kind; its CSV files (one folder per target), its text
    reports and its dashboard numbers are published beside each other."""
    feed = Feed(spark, folder)
    table = feed.table(kind)

    def write(run: str) -> None:
        S.write_processed(table, kind, run)
        dashboard(spark, folder).write.parquet(f"{run}/dashboard")
        if reports:
            S.write_reports(reports(spark, folder), kind, S.TARGET_COLUMN[kind], f"{run}/reports")

    _publish(feed, f"{kind}_pipeline", out_dir, write)
    return table


def company_due_diligence(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Applications of each watched company; writes table, memos and dashboard numbers."""
    return _pipeline(spark, folder, "company", out_dir, dashboard_company, diligence_memo).select(*P.COMPANY_COLUMNS)


def keyword_landscape(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Applications of each watched keyword; writes table and dashboard numbers."""
    return _pipeline(spark, folder, "keyword", out_dir, dashboard_keyword).select(*P.KEYWORD_COLUMNS)


def cpc_landscape(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Applications of each watched code; writes table, reports and dashboard numbers."""
    return _pipeline(spark, folder, "cpc", out_dir, dashboard_cpc, _landscape_reports).select(*P.CPC_COLUMNS)


def firm_profile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cases of each watched law firm; writes table and dashboard numbers."""
    return _pipeline(spark, folder, "firm", out_dir, dashboard_firm).select(*P.FIRM_COLUMNS)


# ---------------------------------------------------------------------------
# Name resolution and classification over the corpus
# ---------------------------------------------------------------------------


def _corpus(spark, folder):
    return Feed(spark, folder).corpus


def party_fields(spark: SparkSession, folder: str) -> DataFrame:
    return PT.party_fields(_corpus(spark, folder).select("app_number", "doc"))


def resolve_company(spark: SparkSession, folder: str) -> DataFrame:
    return PT.resolve_company(_corpus(spark, folder).select("app_number", "doc")).select("app_number", "company", "tier")


def resolve_client(spark: SparkSession, folder: str) -> DataFrame:
    return PT.resolve_client(_corpus(spark, folder).select("app_number", "doc")).select("app_number", "client", "step")


def owner_resolution_compare(spark: SparkSession, folder: str) -> DataFrame:
    base = _corpus(spark, folder).select("app_number", "owner", "doc")
    both = PT.resolve_client(PT.resolve_company(PT.with_party_members(base)))
    from patentlens.functions.text import strip_ws

    def u(c):
        return F.upper(strip_ws(F.col(c)))
    agree = F.coalesce((u("owner") == u("company")) & (u("company") == u("client")), F.lit(False))
    return both.select("app_number", "owner", "company", "client", agree.alias("agree"))


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return c.select("app_number", "raw_status", F.col("category").alias("short_label"),
                    long_label(F.col("category")).alias("long_label"))


def technology_scores(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed(spark, folder)
    return T.technology_scores(feed.corpus.select("app_number", "title"), feed.vocabulary)


def classify_technology(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed(spark, folder)
    return T.classify_technology(feed.corpus.select("app_number", "title"), feed.vocabulary) \
        .select("app_number", "title", "tech_area", "best_score")


def technology_term_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus application: its technology area and best score, with the
    vocabulary terms the title matched (category, term, points), to audit
    why a title got its area."""
    feed = Feed(spark, folder)
    return T.technology_term_matches(feed.corpus.select("app_number", "title"), feed.vocabulary) \
        .select("app_number", "title", "tech_area", "best_score", "matched_terms")


def firm_client_pairs(spark: SparkSession, folder: str) -> DataFrame:
    c = PT.resolve_client(_corpus(spark, folder).select("app_number", "firm", "filing_date", "doc"))
    return A.firm_client_pairs(c)


def owner_portfolio_health(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.owner_portfolio_health(_corpus(spark, folder), as_of)


def firm_portfolio_health(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per correspondence firm in the corpus, with no watch list: lifecycle
    counts, allowance rate, recent filings and distinct owners, to compare
    firms' prosecution outcomes side by side."""
    return A.firm_portfolio_health(_corpus(spark, folder), as_of)


# ---------------------------------------------------------------------------
# Company aggregates
# ---------------------------------------------------------------------------


def _company(spark, folder):
    return Feed(spark, folder).table("company")


def portfolio_health(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.portfolio_health(_company(spark, folder), as_of)


def counsel_of_record(spark: SparkSession, folder: str) -> DataFrame:
    return A.counsel_of_record(_company(spark, folder))


def status_mix_raw(spark: SparkSession, folder: str) -> DataFrame:
    return A.status_mix_raw(_company(spark, folder))


def lifecycle_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.lifecycle_mix(_company(spark, folder))


def filings_by_year_status_company(spark: SparkSession, folder: str) -> DataFrame:
    return A.filings_by_year_status(_company(spark, folder), "target_company", "business_category", True)


def counsel_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return A.counsel_timeline(_company(spark, folder))


def top_firms_company(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return A.top_firms_company(_company(spark, folder), k)


def filing_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.filing_date_quantiles(_company(spark, folder))


def diligence_memo(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = _company(spark, folder)
    return RP.diligence_memo(A.portfolio_health(rows, as_of), A.counsel_of_record(rows), A.status_mix_raw(rows), as_of)


def dashboard_company(spark: SparkSession, folder: str) -> DataFrame:
    rows = _company(spark, folder)
    return D.company_dashboard(A.lifecycle_mix(rows),
                               A.filings_by_year_status(rows, "target_company", "business_category", True),
                               A.top_firms_company(rows))


# ---------------------------------------------------------------------------
# Keyword aggregates
# ---------------------------------------------------------------------------


def _keyword(spark, folder):
    return Feed(spark, folder).table("keyword")


def in_house_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return A.in_house_by_company(_keyword(spark, folder)).select("keyword", "pos", "company", "original_firm", "law_firm")


def top_external_firms(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return A.top_external_firms(A.in_house_by_company(_keyword(spark, folder)), k)


def top_firm_cases(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    ih = A.in_house_by_company(_keyword(spark, folder))
    return A.top_firm_cases(ih, k).drop("company")


def firm_status_matrix(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    ih = A.in_house_by_company(_keyword(spark, folder))
    return A.firm_status_matrix(A.top_firm_cases(ih, k))


def firm_client_breakdown(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    ih = A.in_house_by_company(_keyword(spark, folder))
    return A.firm_client_breakdown(A.top_firm_cases(ih, k))


def filings_by_year_status_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return A.filings_by_year_status(_keyword(spark, folder), "keyword", "lifecycle_category", True)


def top_companies_keyword(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return A.top_companies_keyword(_keyword(spark, folder), k)


def dashboard_keyword(spark: SparkSession, folder: str) -> DataFrame:
    rows = _keyword(spark, folder)
    cases = A.top_firm_cases(A.in_house_by_company(rows), 5)
    return D.keyword_dashboard(A.filings_by_year_status(rows, "keyword", "lifecycle_category", True),
                               A.top_companies_keyword(rows), A.firm_status_matrix(cases),
                               A.firm_client_breakdown(cases))


# ---------------------------------------------------------------------------
# CPC aggregates
# ---------------------------------------------------------------------------


def _cpc(spark, folder):
    return Feed(spark, folder).table("cpc")


def top_companies_cpc(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return A.top_companies_cpc(_cpc(spark, folder), k)


def top_firms_cpc(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return A.top_firms_cpc(_cpc(spark, folder), k)


def filing_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.filing_trend(_cpc(spark, folder))


def _landscape_reports(spark: SparkSession, folder: str) -> DataFrame:
    rows = _cpc(spark, folder)
    return RP.landscape_report(rows, A.top_companies_cpc(rows), A.top_firms_cpc(rows))


def landscape_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One text report per watched classification code, also written as one
    file per code."""
    reports = _landscape_reports(spark, folder)
    _publish(Feed(spark, folder), "reports", out_dir, lambda run: S.write_reports(reports, "cpc", "cpc_code", run))
    return reports


def dashboard_cpc(spark: SparkSession, folder: str) -> DataFrame:
    rows = _cpc(spark, folder)
    return D.cpc_dashboard(A.top_companies_cpc(rows), A.top_firms_cpc(rows), A.filing_trend(rows))


# ---------------------------------------------------------------------------
# Firm aggregates
# ---------------------------------------------------------------------------


def _firm(spark, folder):
    return Feed(spark, folder).table("firm")


def tech_area_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.tech_area_mix(_firm(spark, folder))


def filings_by_year_status_firm(spark: SparkSession, folder: str) -> DataFrame:
    return A.filings_by_year_status(_firm(spark, folder), "target_firm", "pipeline_status", False)


def top_clients_firm(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    return A.top_clients_firm(_firm(spark, folder), k)


def dashboard_firm(spark: SparkSession, folder: str) -> DataFrame:
    rows = _firm(spark, folder)
    return D.firm_dashboard(A.tech_area_mix(rows),
                            A.filings_by_year_status(rows, "target_firm", "pipeline_status", False),
                            A.top_clients_firm(rows))


# ---------------------------------------------------------------------------
# Cross-kind
# ---------------------------------------------------------------------------


def company_firm_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return A.company_firm_overlap(Feed(spark, folder).hits(["company", "firm"]))


# ---------------------------------------------------------------------------
# Outputs written to storage and read back
# ---------------------------------------------------------------------------


def write_processed_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the four processed tables as CSV (one folder per kind and target
    slug) and return the row counts read back from the files."""
    feed = Feed(spark, folder)

    def write(run: str) -> None:
        for kind in S.CSV_HEADERS:
            S.write_processed(feed.table(kind), kind, run)

    return S.count_processed_rows(spark, _publish(feed, "processed", out_dir, write))


def read_processed_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the company table as CSV and read it back with typed columns."""
    feed = Feed(spark, folder)
    run = _publish(feed, "company_table", out_dir,
                   lambda run: S.write_processed(feed.table("company"), "company", run))
    return S.read_processed(spark, run, "company").select(*P.COMPANY_COLUMNS)


def read_legacy_tables(spark: SparkSession, files: str, kind: str = "company") -> DataFrame:
    """Processed tables of one kind that were saved as one CSV file per target,
    from the folder ``files``.  They carry no positions, so each target's rows
    are numbered anew, newest filing first."""
    return S.read_legacy_processed(spark, files, kind)


def write_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one text file per classification-code report and read them back."""
    run = _publish(Feed(spark, folder), "reports", out_dir,
                   lambda run: S.write_reports(_landscape_reports(spark, folder), "cpc", "cpc_code", run))
    return S.read_reports(spark, run, "cpc_code")


def export_raw_hits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every hit as a JSON line (requested fields plus search tags),
    one folder per kind and slug, and return the lines read back."""
    feed = Feed(spark, folder)

    def write(run: str) -> None:
        hits = feed.hits().join(feed.corpus.select("record_id", "doc"), "record_id")
        S.write_raw_hits(S.raw_hit_lines(hits), run)

    return S.read_raw_hits(spark, _publish(feed, "raw_hits", out_dir, write))


# ---------------------------------------------------------------------------
# Files of earlier project folders
# ---------------------------------------------------------------------------


def import_raw_hit_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Search results that earlier projects saved as JSON arrays, as one typed
    table of hits; unreadable files are listed in a quarantine beside it."""
    hits, bad = SF.read_raw_hit_files(read_table(spark, folder, "saved_files"))

    def write(run: str) -> None:
        hits.write.parquet(f"{run}/hits")
        bad.write.parquet(f"{run}/quarantine")

    run = _publish(Feed(spark, folder), "imported_hits", out_dir, write, ["saved_files"])
    return spark.read.parquet(f"{run}/hits")


def rerun_saved_searches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The searches that earlier projects saved, run again over today's corpus:
    which applications are new, gone, changed or the same."""
    saved = import_raw_hit_files(spark, folder, out_dir)
    searches = saved_searches(saved)
    feed = Feed(spark, folder)
    return compare_with_saved(saved, materialize(match_targets(feed.corpus, searches), "saved_search_matches"), feed.corpus)


def import_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Processed tables that earlier projects saved as CSV, as one typed table."""
    return SF.read_processed_files(read_table(spark, folder, "saved_files"))


def import_watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Watch lists that earlier projects saved as CSV, cleaned for searching."""
    return SF.read_watch_list_files(read_table(spark, folder, "saved_files"))


# ---------------------------------------------------------------------------
# Audits and corpus-wide analysis
# ---------------------------------------------------------------------------


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    from patentlens.operators.quality import ingest_quality_report as run
    raw = Feed(spark, folder).raw
    return run(raw.app_records, raw.search_pages)


def repeated_applications(spark: SparkSession, folder: str) -> DataFrame:
    from patentlens.operators.quality import repeated_applications as run
    raw = Feed(spark, folder).raw
    return run(raw.app_records, raw.search_pages)


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    from patentlens.operators.quality import status_changes as run
    raw = Feed(spark, folder).raw
    return run(raw.app_records, raw.search_pages)


def counsel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose counsel of record changed between fetches: the
    first and last firm, when they were seen, and how many times the firm
    changed from one fetch to the next."""
    from patentlens.operators.quality import counsel_changes as run
    raw = Feed(spark, folder).raw
    return run(raw.app_records, raw.search_pages)


def application_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dated periods of unchanged status, owner and counsel per application,
    kept as a stored table."""
    feed = Feed(spark, folder)
    records = R.wrapper_records(feed.raw.app_records, feed.raw.search_pages)
    run = _publish(feed, "application_history", out_dir,
                   lambda run: H.application_history(records).write.parquet(run), FEED[:2])
    return spark.read.parquet(run)


def counsel_at_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """The law firm in charge on the day of each rejection, so that outcomes
    count for the right counsel after a change."""
    return CO.counsel_at_rejection(_corpus(spark, folder), application_history(spark, folder))


def counsel_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Firms that worked for two watched companies on the same days."""
    return CO.counsel_conflicts(_company(spark, folder), _corpus(spark, folder))


def classification_tree(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Filings, grants and owners at every level of the classification."""
    return CL.classification_tree(_corpus(spark, folder), as_of)


def filing_bursts(spark: SparkSession, folder: str, max_gap: int = 60, min_filings: int = 3) -> DataFrame:
    """Series of applications that an owner filed in one class within a short time."""
    return CL.filing_bursts(_corpus(spark, folder), max_gap, min_filings)


def allowance_curves(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per classification class, how long applications wait for allowance."""
    return AL.allowance_curves(AL.waiting_times(_corpus(spark, folder), as_of))


def allowance_forecast(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How likely each pending application of a watched company is to be
    allowed within a year."""
    feed = Feed(spark, folder)
    waits = materialize(AL.waiting_times(feed.corpus, as_of), "waiting_times")
    return AL.allowance_forecast(waits, AL.allowance_curves(waits), feed.hits(["company"]), as_of)


def examiner_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes, rejections and time to the first rejection per patent examiner."""
    return H.examiner_statistics(_corpus(spark, folder))


def hits_by_watch_version(spark: SparkSession, folder: str) -> DataFrame:
    """The watch-list version that first found each hit, and whether the
    application or the target was new."""
    feed = Feed(spark, folder)
    records = R.wrapper_records(feed.raw.app_records, feed.raw.search_pages)
    return first_finds(read_table(spark, folder, "watch_edits"), feed.raw.app_records, records, feed.corpus)


def prior_art_candidates(spark: SparkSession, folder: str, k: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """Similar earlier applications of other owners, for each application of a
    watched company."""
    feed = Feed(spark, folder)
    return similar_earlier_applications(feed.corpus, feed.hits(["company"]), k, min_similarity)


def approx_distinct_apps_by_firm(spark: SparkSession, folder: str) -> DataFrame:
    from patentlens.operators.quality import approx_distinct_apps_by_firm as run
    raw = Feed(spark, folder).raw
    return run(raw.app_records, raw.search_pages)


def party_name_components(spark: SparkSession, folder: str) -> DataFrame:
    from patentlens.operators.components import party_name_components as run
    return run(_corpus(spark, folder).select("record_id", "doc"))


def party_name_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Party names that differ by one or two characters, so that misspelt
    owners can be merged before portfolios are counted."""
    names = name_edges(_corpus(spark, folder).select("record_id", "doc")).groupBy("name").agg(F.count("*").alias("records"))
    return similar_names(materialize(names, "party_names"))


def likely_next_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that each watched law firm doesn't serve yet, by how closely
    shared clients and firms link them to it."""
    targets = Feed(spark, folder).targets.where("kind = 'firm'")
    # Stored first: a filter on the clients would move below their resolution and repeat it.
    return clients_near_firms(materialize(firm_client_pairs(spark, folder), "firm_client_pairs"), targets)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def stream_current_applications(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """``work_dir`` keeps the stream's checkpoint and output; a later call with
    the same folder goes on from there."""
    from patentlens.streaming.jobs import stream_current_applications as run
    return run(spark, folder, work_dir)


def stream_records_per_hour(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """``work_dir`` keeps the stream's checkpoint and output; a later call with
    the same folder goes on from there."""
    from patentlens.streaming.jobs import stream_records_per_hour as run
    return run(spark, folder, work_dir)


def stream_new_hits(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """``work_dir`` keeps the stream's checkpoint and output; a later call with
    the same folder goes on from there."""
    from patentlens.streaming.jobs import stream_new_hits as run
    return run(spark, folder, work_dir)


def silent_after_rejection(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """``work_dir`` keeps the stream's checkpoint and output; a later call with
    the same folder goes on from there."""
    from patentlens.streaming.jobs import silent_after_rejection as run
    return run(spark, folder, work_dir)
