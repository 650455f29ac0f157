"""Text expressions: normalisation for phrase search, stripping, title case, slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are neither letters nor digits separate words.
_NON_ALNUM = r"[^\p{L}\p{N}]+"
# Unicode white space at either end of a value.
_EDGE_WS = r"(?U)^\s+|\s+$"


def norm(col: Column) -> Column:
    """Phrase-search normal form: lower case, non-alphanumeric runs to one
    space, one space added at each end.

    A phrase matches a text when ``norm(phrase)`` is non-blank and a
    substring of ``norm(text)``; the padding puts matches on word boundaries.
    """
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(col), _NON_ALNUM, " "), F.lit(" "))


def norm_is_blank(normed: Column) -> Column:
    return F.trim(normed) == F.lit("")


def words(normed: Column) -> Column:
    """Distinct words of an already normalised text."""
    return F.array_distinct(F.filter(F.split(F.trim(normed), " "), lambda w: w != F.lit("")))


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    ``o'neil 10x ltd`` becomes ``O'Neil 10X Ltd``; ``initcap`` alone would
    give ``O'neil 10x Ltd`` because it only splits on spaces.
    """
    pieces = F.regexp_extract_all(col, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )


def first_word(col: Column) -> Column:
    """First white-space separated word, or the empty string."""
    return F.regexp_extract(col, r"(?U)\S+", 0)


def code_norm(col: Column) -> Column:
    """Classification codes compare upper-cased with all white space removed."""
    return F.regexp_replace(F.upper(col), r"(?U)\s+", "")


def slug(kind: Column, target: Column) -> Column:
    """Folder-safe name of a target.

    Lower case with spaces turned into ``_``; company also drops commas, firm
    drops commas and turns ``&`` into ``and``, keyword turns ``-`` into ``_``
    and cpc turns ``/`` into ``_``.
    """
    base = F.lower(target)
    return (
        F.when(kind == "company", F.replace(F.replace(base, F.lit(","), F.lit("")), F.lit(" "), F.lit("_")))
        .when(kind == "firm", F.replace(F.replace(F.replace(base, F.lit(","), F.lit("")),
                                                  F.lit("&"), F.lit("and")), F.lit(" "), F.lit("_")))
        .when(kind == "keyword", F.translate(base, " -", "__"))
        .when(kind == "cpc", F.translate(base, " /", "__"))
        .otherwise(F.replace(base, F.lit(" "), F.lit("_")))
    )


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when ``col`` contains at least one of ``needles`` (plain substrings)."""
    out = F.lit(False)
    for needle in needles:
        out = out | F.coalesce(F.contains(col, F.lit(needle)), F.lit(False))
    return out


def shorten(col: Column, width: int, suffix: str) -> Column:
    """Cut a label to ``width`` characters plus ``suffix`` when it is longer."""
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit(suffix))).otherwise(col)
