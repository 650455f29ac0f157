"""Text reports: a due-diligence memo per company and a landscape report per
classification code.  Each report is assembled from already-aggregated rows
(at most a few dozen lines per target), so the per-target line lists that are
gathered are bounded by the top-k sizes, never by the number of hits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_70_EQ, RULE_70_DASH = "=" * 70, "-" * 70


def _lines(df: DataFrame, key: str, order: str, line: Column, name: str) -> DataFrame:
    """Per key, the ``line`` texts joined in ``order``, each ending in a newline."""
    return df.groupBy(key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), line.alias("l")))),
                                 lambda s: s["l"]), "").alias(name))


def _count_line(count: Column, name: Column) -> Column:
    return F.concat(F.lit("  ["), F.format_string("%03d", count), F.lit(" Patents] "), name, F.lit("\n"))


def landscape_report(cpc_rows: DataFrame, top_companies: DataFrame, top_firms: DataFrame) -> DataFrame:
    """(cpc_code, report): the code's technology, its top owners and top firms."""
    first = cpc_rows.groupBy("cpc_code").agg(F.min_by("technology", "pos").alias("technology"))
    comp = _lines(top_companies, "cpc_code", "rank", _count_line(F.col("count"), F.col("company")), "company_lines")
    firms = _lines(top_firms, "cpc_code", "rank", _count_line(F.col("count"), F.col("law_firm")), "firm_lines")
    out = first.join(comp, "cpc_code", "left").join(firms, "cpc_code", "left")
    report = F.concat(
        F.lit("INDUSTRY LANDSCAPE REPORT: "), F.upper("technology"), F.lit(" ("), F.col("cpc_code"), F.lit(")\n"),
        F.lit(RULE_70_EQ + "\n\n"),
        F.lit("1. TOP 10 COMPANIES DOMINATING THIS SPACE\n" + RULE_70_DASH + "\n"),
        F.coalesce("company_lines", F.lit("")),
        F.lit("\n2. TOP 10 LAW FIRMS IN THIS SPACE (Your Targets!)\n" + RULE_70_DASH + "\n"),
        F.coalesce("firm_lines", F.lit("")),
    )
    return out.select("cpc_code", report.alias("report"))


def diligence_memo(health: DataFrame, counsel: DataFrame, status_mix: DataFrame, as_of: dt.date) -> DataFrame:
    """(target_company, report): a Markdown memo with the company's portfolio
    in one sentence, then a table of its counsel with their contacts and a
    table of its applications by status."""
    def table_row(*cells: Column) -> Column:
        return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |\n"))

    def share(value: str) -> Column:
        return F.concat(F.format_number(value, 1), F.lit(" %"))

    firms = _lines(counsel, "target_company", "rank", table_row(
        F.col("law_firm"), F.col("cases").cast("string"), share("pct"), F.col("contacts")), "firms")
    statuses = _lines(status_mix, "target_company", "rank", table_row(
        F.col("raw_status"), F.col("count").cast("string")), "statuses")
    summary = F.format_string(
        "%d applications: %d granted, %d pending, %d abandoned. %d were filed in the two years before %s.",
        "total", "granted", "pending", "abandoned", "velocity", F.lit(as_of.isoformat()))
    report = F.concat(
        F.lit("# Patent portfolio of "), F.col("target_company"), F.lit("\n\n"), summary,
        F.lit(" Of those decided, "), share("allowance_rate"), F.lit(" were allowed.\n\n"),
        F.lit("| Counsel | Cases | Share | Contacts |\n| --- | --- | --- | --- |\n"), F.coalesce("firms", F.lit("")),
        F.lit("\n| Status | Applications |\n| --- | --- |\n"), F.coalesce("statuses", F.lit("")))
    joined = health.join(firms, "target_company", "left").join(statuses, "target_company", "left")
    return joined.select("target_company", report.alias("report"))
