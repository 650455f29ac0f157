"""Physical plans of the read-only jobs: no cross joins, no nested-loop
joins and no Python evaluation, so every job stays in the JVM and its joins
stay keyed as the feed grows."""

from __future__ import annotations

import pytest

from patentlens.plans import jobs

READ_ONLY_JOBS = [
    "ingest_applications", "current_applications", "read_watch_targets", "hits_from_pages", "search_all_targets",
    "company_due_diligence", "keyword_landscape", "cpc_landscape", "firm_profile", "search_company",
    "search_keyword", "search_cpc", "firm_match_keys", "search_firm", "search_cpc_year", "search_cpc_subgroup",
    "newest_per_target", "top_firm_cases", "party_fields", "resolve_company", "resolve_client",
    "in_house_by_company", "technology_scores", "classify_technology", "technology_term_matches",
    "owner_resolution_compare",
    "classify_status", "firm_client_pairs", "portfolio_health", "counsel_of_record", "status_mix_raw",
    "lifecycle_mix", "tech_area_mix", "filings_by_year_status_company", "filings_by_year_status_keyword",
    "filings_by_year_status_firm", "filing_trend", "counsel_timeline", "top_companies_cpc",
    "top_companies_keyword", "top_clients_firm", "top_firms_cpc", "top_firms_company", "top_external_firms",
    "firm_status_matrix", "firm_client_breakdown", "diligence_memo", "landscape_report", "dashboard_company",
    "dashboard_keyword", "dashboard_cpc", "dashboard_firm", "status_changes", "ingest_quality_report",
    "repeated_applications", "approx_distinct_apps_by_firm", "filing_date_quantiles", "owner_portfolio_health",
    "firm_portfolio_health", "counsel_changes", "company_firm_overlap",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_and_no_python(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert [node for node in FORBIDDEN if node in plan] == []


def test_search_joins_on_keys_with_the_target_side_broadcast(spark, sf0001):
    plan = jobs.search_all_targets(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    # The search itself ran when the hits were stored; its plan is checked here.
    from patentlens.operators.search import match_targets
    from patentlens.plans.feed import Feed
    feed = Feed(spark, sf0001)
    matched = match_targets(feed.corpus, feed.targets)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in matched
    assert "BroadcastNestedLoopJoin" not in matched and "CartesianProduct" not in matched
