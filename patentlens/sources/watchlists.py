"""Watch lists: which companies, keywords, classification codes and law
firms to report on.  Raw rows carry comments, padding, duplicates and a bank
list that no search uses; these readers clean them into one target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlens.functions.text import slug, strip_ws

# List that records candidate firms but is not searched.
UNSEARCHED_LISTS = ["firm_bank"]

# Words dropped from a firm name before it is split into partner names.
FIRM_NOISE_WORDS = ["LLP", "LLC", "P.C.", "PC", "PLLC", "INC.", "LAW", "FIRM", "GROUP"]
# Connecting words that are not partner names.
FIRM_STOP_TOKENS = ["and", "the"]


def _clean(watch_targets: DataFrame) -> DataFrame:
    target = strip_ws(F.col("target"))
    return (
        watch_targets.where(F.col("target").isNotNull())
        .withColumn("target", target)
        .withColumn("description", strip_ws(F.col("description")))
        .where((F.col("target") != "") & ~F.col("target").startswith("#"))
    )


def _first_by_line(df: DataFrame, keys: list[str]) -> DataFrame:
    carried = [c for c in ("list_name", "line_no", "description") if c not in keys]
    body = F.struct(*carried)
    return (
        df.groupBy(*keys).agg(F.min_by(body, F.struct("line_no", "row_id")).alias("_b"))
        .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in carried])
    )


def read_watch_targets(watch_targets: DataFrame) -> DataFrame:
    """One row per (kind, target) of the searched lists.

    Targets are trimmed; null, empty and ``#``-commented rows are dropped; a
    repeated target keeps the list, line and description of its first line.
    Case is kept, so two spellings are two targets.
    """
    cleaned = _clean(watch_targets).where(~F.col("list_name").isin(UNSEARCHED_LISTS))
    firsts = _first_by_line(cleaned, ["kind", "target"])
    return firsts.select(
        "kind", "target", "description", "list_name", "line_no",
        slug(F.col("kind"), F.col("target")).alias("slug"),
    )


def _noise_pattern() -> str:
    alternatives = "|".join(w.replace(".", r"\.") for w in FIRM_NOISE_WORDS)
    return rf"(?i)(?<![\p{{L}}\p{{N}}_])(?:{alternatives})(?![\p{{L}}\p{{N}}_])"


def firm_tokens(name):
    """Partner-name tokens of a firm name, in order, repeats and case kept."""
    stripped = F.regexp_replace(name, _noise_pattern(), " ")
    spaced = F.translate(stripped, "&,.", "   ")
    pieces = F.split(strip_ws(spaced), r"(?U)\s+")
    return F.filter(pieces, lambda p: (p != F.lit("")) & ~F.lower(p).isin(FIRM_STOP_TOKENS))


def firm_match_keys(watch_targets: DataFrame) -> DataFrame:
    """Search keys per firm: the phrase and its partner-name tokens.

    Every list is kept here, the bank list included, so that candidate firms
    can be inspected before they are watched.  The tokens are used only when
    there are at least two of them.
    """
    cleaned = _clean(watch_targets).where(F.col("kind") == "firm")
    firsts = _first_by_line(cleaned, ["list_name", "target"])
    tokens = firm_tokens(F.col("target"))
    return firsts.select(
        "list_name", "target", F.col("target").alias("phrase"), tokens.alias("tokens"),
        (F.size(tokens) >= 2).alias("use_tokens"),
    )
