"""The numbers behind each dashboard, as one long table per kind:
(target, panel, ordinal, label, series, value)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.status import CATEGORY_COLUMNS
from patentlens.functions.text import shorten

DASHBOARD_COLUMNS = ["target", "panel", "ordinal", "label", "series", "value"]


def _panel(df: DataFrame, target: str, panel: str, ordinal: Column, label: Column, series: Column,
           value: Column) -> DataFrame:
    return df.select(
        F.col(target).alias("target"), F.lit(panel).alias("panel"), ordinal.cast("int").alias("ordinal"),
        label.cast("string").alias("label"), series.alias("series"), value.cast("bigint").alias("value"))


def ranked_panel(df: DataFrame, target: str, panel: str, label: Column, rank: str = "rank") -> DataFrame:
    return _panel(df, target, panel, F.col(rank), label, F.lit("count"), F.col("count"))


def year_status_panel(df: DataFrame, target: str) -> DataFrame:
    """One row per (target, year, category column), zeros included; the
    ordinal is the year's position among the target's years."""
    pos = F.row_number().over(Window.partitionBy(target).orderBy("year"))
    long = df.withColumn("_ord", pos).unpivot([target, "year", "_ord"], CATEGORY_COLUMNS, "series", "value")
    return _panel(long, target, "year_status", F.col("_ord"), F.col("year"), F.col("series"), F.col("value"))


def year_panel(df: DataFrame, target: str, panel: str) -> DataFrame:
    pos = F.row_number().over(Window.partitionBy(target).orderBy("year"))
    return _panel(df.withColumn("_ord", pos), target, panel, F.col("_ord"), F.col("year"), F.lit("count"),
                  F.col("count"))


def category_panel(df: DataFrame, target: str, panel: str, rank: str) -> DataFrame:
    long = df.unpivot([target, "law_firm", rank], CATEGORY_COLUMNS, "series", "value")
    return _panel(long, target, panel, F.col(rank), F.col("law_firm"), F.col("series"), F.col("value"))


def union_panels(*panels: DataFrame) -> DataFrame:
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out.select(*DASHBOARD_COLUMNS)


def company_dashboard(lifecycle: DataFrame, year_status: DataFrame, top_firms: DataFrame) -> DataFrame:
    return union_panels(
        ranked_panel(lifecycle, "target_company", "lifecycle", F.col("business_category")),
        year_status_panel(year_status, "target_company"),
        ranked_panel(top_firms, "target_company", "top_firms", shorten(F.col("law_firm"), 30, "...")),
    )


def keyword_dashboard(year_status: DataFrame, top_companies: DataFrame, matrix: DataFrame,
                      breakdown: DataFrame) -> DataFrame:
    return union_panels(
        year_status_panel(year_status, "keyword"),
        ranked_panel(top_companies, "keyword", "top_companies", shorten(F.col("company"), 25, "...")),
        category_panel(matrix, "keyword", "firm_status", "firm_rank"),
        _panel(breakdown, "keyword", "client_mix", F.col("firm_rank") * 10 + F.col("segment_no"),
               shorten(F.col("segment"), 14, ".."), F.col("law_firm"), F.col("count")),
    )


def cpc_dashboard(top_companies: DataFrame, top_firms: DataFrame, trend: DataFrame) -> DataFrame:
    return union_panels(
        ranked_panel(top_companies, "cpc_code", "top_companies", F.col("company")),
        ranked_panel(top_firms, "cpc_code", "top_firms", F.col("law_firm")),
        year_panel(trend, "cpc_code", "trend"),
    )


def firm_dashboard(tech_mix: DataFrame, year_status: DataFrame, top_clients: DataFrame) -> DataFrame:
    return union_panels(
        ranked_panel(tech_mix, "target_firm", "tech_mix", F.col("tech_area")),
        year_status_panel(year_status, "target_firm"),
        ranked_panel(top_clients, "target_firm", "top_clients", F.col("corporate_client")),
    )
