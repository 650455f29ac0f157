"""Lifecycle category of an application from its free-text status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patentlens.functions.text import contains_any

# The five categories, short label -> long label, in rule order.
SHORT_TO_LONG = {
    "Provisional": "Provisional (Placeholder)",
    "PCT (Intl)": "PCT (Intl. Placeholder)",
    "Granted": "Enforceable (Granted)",
    "Abandoned": "Abandoned (Wastage)",
    "Pending": "Pipeline (Active/Pending)",
}
# Pivot column names used by the year-by-status tables, per short label.
SHORT_TO_COLUMN = {
    "Provisional": "provisional",
    "PCT (Intl)": "pct",
    "Granted": "granted",
    "Abandoned": "abandoned",
    "Pending": "pending",
}
LONG_TO_COLUMN = {SHORT_TO_LONG[k]: v for k, v in SHORT_TO_COLUMN.items()}
CATEGORY_COLUMNS = list(SHORT_TO_COLUMN.values())


def category(status: Column) -> Column:
    """Short lifecycle label.  Substring tests on the upper-cased status, the
    first match winning: PROVISIONAL; PCT or INTERNATIONAL; PATENTED, ISSUED
    or ALLOW; ABANDON; anything else (null included) is pending.

    The tests ignore word boundaries on purpose: an allowance notice counts
    as granted and "Non-Provisional ..." as provisional.
    """
    up = F.upper(status)
    return (
        F.when(contains_any(up, ["PROVISIONAL"]), F.lit("Provisional"))
        .when(contains_any(up, ["PCT", "INTERNATIONAL"]), F.lit("PCT (Intl)"))
        .when(contains_any(up, ["PATENTED", "ISSUED", "ALLOW"]), F.lit("Granted"))
        .when(contains_any(up, ["ABANDON"]), F.lit("Abandoned"))
        .otherwise(F.lit("Pending"))
    )


def long_label(short: Column) -> Column:
    expr = F.lit(None).cast("string")
    chain = None
    for s, l in SHORT_TO_LONG.items():
        chain = F.when(short == s, F.lit(l)) if chain is None else chain.when(short == s, F.lit(l))
    return chain.otherwise(expr)


def column_name_of_long(long: Column) -> Column:
    chain = None
    for l, c in LONG_TO_COLUMN.items():
        chain = F.when(long == l, F.lit(c)) if chain is None else chain.when(long == l, F.lit(c))
    return chain


def column_name_of_short(short: Column) -> Column:
    chain = None
    for s, c in SHORT_TO_COLUMN.items():
        chain = F.when(short == s, F.lit(c)) if chain is None else chain.when(short == s, F.lit(c))
    return chain
