"""Searching the corpus for every watch-list target in one pass.

Matching rules:

* company: the target phrase matches some string value anywhere in the
  record (keys never match, a phrase never spans two values);
* keyword: the phrase matches the title;
* cpc: the code, upper-cased without white space, equals one of the
  record's codes;
* firm: the phrase matches some string value, or, when the name has two or
  more partner tokens, every token matches some line one of the
  correspondence bag, or every token matches some line two.

A phrase matches when its normal form (see :func:`patentlens.functions.text.norm`)
is a substring of the value's, which puts matches on word boundaries.

Plan.  Matching every record against every target would cost records x
targets.  Instead each target contributes one *key word* (the word that the
fewest other targets have; for codes, the code itself).  Each record is
normalised once, into a text that keeps its values apart, and split into words,
and only the words that are some target's key word meet the targets in a join.
Only those few pairs are tested with the full phrase.  The cost grows with the
text of the records, not with the length of the watch lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.jsontext import string_values_of
from patentlens.functions.text import code_norm, norm, words
from patentlens.sources.watchlists import firm_tokens

# Up to this many key words the records' words are looked up in a list of them;
# above, every word of a record takes part in a join that Spark plans by size.
MAX_LISTED_KEYS = 10_000

SCOPES_BY_KIND = {
    "company": ["any"],
    "keyword": ["title"],
    "cpc": ["code"],
    "firm": ["any", "l1", "l2"],
}


def _with_key_word(phrases: DataFrame) -> DataFrame:
    """Phrases (``tnorm``) with their ``key``: the word that the fewest phrases
    have, as names share words like "holdings"; the longest of several."""
    spread = phrases.withColumn("key", F.explode(words(F.col("tnorm"))))
    shared = spread.withColumn("_n", F.count("*").over(Window.partitionBy("scope", "key")))
    return shared.groupBy(*phrases.columns).agg(F.min_by("key", F.struct("_n", -F.length("key"), "key")).alias("key"))


def target_keys(targets: DataFrame) -> DataFrame:
    """Join keys of the targets: (kind, target, scope, key, clause, tnorm,
    token_idx, n_tokens).  Targets whose phrase normalises to nothing get no
    phrase key and so match nothing."""
    phrase = targets.where(F.col("kind").isin("company", "keyword", "firm")).select(
        "kind", "target",
        F.when(F.col("kind") == "keyword", F.lit("title")).otherwise(F.lit("any")).alias("scope"),
        F.lit("phrase").alias("clause"),
        norm(F.col("target")).alias("tnorm"),
        F.lit(None).cast("int").alias("token_idx"),
        F.lit(None).cast("int").alias("n_tokens"),
    )

    code = targets.where(F.col("kind") == "cpc").select(
        "kind", "target", F.lit("code").alias("scope"), F.lit("code").alias("clause"),
        F.lit(None).cast("string").alias("tnorm"),
        F.lit(None).cast("int").alias("token_idx"), F.lit(None).cast("int").alias("n_tokens"),
        code_norm(F.col("target")).alias("key"),
    )

    toks = firm_tokens(F.col("target"))
    token = (
        targets.where(F.col("kind") == "firm")
        .select("kind", "target", toks.alias("tokens"))
        .where(F.size("tokens") >= 2)
        .select("kind", "target", F.posexplode("tokens").alias("token_idx", "token"),
                F.size("tokens").alias("n_tokens"))
        .select("kind", "target", F.explode(F.array(F.lit("l1"), F.lit("l2"))).alias("scope"),
                F.lit("tokens").alias("clause"), norm(F.col("token")).alias("tnorm"),
                F.col("token_idx").cast("int").alias("token_idx"), F.col("n_tokens").cast("int").alias("n_tokens"))
    )
    keys = _with_key_word(phrase.unionByName(token)).unionByName(code)
    return keys.where(F.col("key").isNotNull() & (F.col("key") != ""))


# Stands between two values of a record; no normalised phrase holds it.
BETWEEN = '"'
# A key with what follows it up to the next string, or a string value (group 1)
# with what follows it, in JSON text without escapes.
_KEY_OR_VALUE = r'"[^"]*+"\s*+:[^"]*+|("[^"]*+")[^"]*+'


def _searched_text(scope: str) -> Column:
    """The normal forms of all values of a scope in one text, kept apart, so that
    it holds a phrase if and only if some value does."""
    values = {"any": string_values_of(F.col("doc")), "title": F.array("title"), "l1": F.col("l1"), "l2": F.col("l2")}[scope]
    joined = F.array_join(F.transform(values, norm), BETWEEN)
    if scope != "any":
        return joined
    # Without escapes the values stand in the text as they are and need no parsing.
    only_values = F.lower(F.regexp_replace("doc", _KEY_OR_VALUE, "$1"))
    normed = F.replace(F.regexp_replace(only_values, r'[^\p{L}\p{N}"]+', " "), F.lit('"'), F.lit(f" {BETWEEN} "))
    return F.when(F.contains("doc", F.lit("\\")), joined).otherwise(normed)


def with_keys_in_title(records: DataFrame, targets: DataFrame) -> DataFrame:
    """The records whose title holds the key word of a keyword target: all its
    hits and few others, found without a join.  Above :data:`MAX_LISTED_KEYS`
    key words, all records."""
    keys = target_keys(targets.where(F.col("kind") == "keyword")).select("key").distinct()
    # At most MAX_LISTED_KEYS + 1 words reach the driver.
    listed = [r["key"] for r in keys.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(listed) > MAX_LISTED_KEYS:
        return records
    return records.where(F.exists(F.split(_searched_text("title"), " "), lambda w: w.isin(listed)))


def possible_matches(records: DataFrame, keys: DataFrame, scopes: list[str]) -> DataFrame:
    """Records with the rows of ``keys`` whose key they hold, and their searched
    text per scope (``text_any`` and so on).  ``records`` must carry record_id,
    app_number, filing_date and the columns the scopes read: doc (any), title,
    l1, l2, codes."""
    texts = records.select("record_id", "app_number", "filing_date", *["codes" for s in scopes if s == "code"],
                           *[_searched_text(s).alias(f"text_{s}") for s in scopes if s != "code"])
    # At most MAX_LISTED_KEYS + 1 words reach the driver.
    listed = keys.select("scope", "key").distinct().limit(MAX_LISTED_KEYS + 1).collect()
    few = len(listed) <= MAX_LISTED_KEYS

    def found(scope: str) -> Column:
        held = F.transform("codes", code_norm) if scope == "code" else F.split(f"text_{scope}", " ")
        wanted = [r["key"] for r in listed if r["scope"] == scope]
        held = F.filter(held, lambda w: w.isin(wanted) if few else w != F.lit(""))
        tagged = F.transform(F.array_distinct(held), lambda w: F.struct(F.lit(scope).alias("scope"), w.alias("key")))
        return F.coalesce(tagged, F.array().cast("array<struct<scope:string,key:string>>"))

    probes = F.explode(F.concat(*[found(s) for s in scopes])).alias("probe")
    if few:
        return texts.select("*", probes).select("*", "probe.*").join(F.broadcast(keys), ["scope", "key"])
    # Long lists: only ids and words are shuffled, and texts only for those that met a key.
    met = texts.select("record_id", probes).select("record_id", "probe.*").join(keys, ["scope", "key"])
    return texts.join(met, "record_id")


def match_targets(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct (kind, target, record_id, app_number, filing_date) matches."""
    kinds = [r["kind"] for r in targets.select("kind").distinct().collect()]
    scopes = sorted({s for k in kinds for s in SCOPES_BY_KIND.get(k, [])})
    keys = target_keys(targets)
    if not scopes:
        return keys.select("kind", "target", F.lit(None).cast("bigint").alias("record_id"),
                           F.lit(None).cast("string").alias("app_number"),
                           F.lit(None).cast("date").alias("filing_date")).limit(0)
    holds = F.col("scope") == "code"
    for scope in scopes:
        if scope != "code":
            holds = F.when(F.col("scope") == scope, F.contains(F.col(f"text_{scope}"), F.col("tnorm"))).otherwise(holds)
    hit = possible_matches(records, keys, scopes).where(holds)
    token = F.col("clause") == "tokens"
    grouped = hit.groupBy("kind", "target", "record_id").agg(
        F.max(~token).alias("direct"),
        F.collect_set(F.when(token & (F.col("scope") == "l1"), F.col("token_idx"))).alias("l1_tokens"),
        F.collect_set(F.when(token & (F.col("scope") == "l2"), F.col("token_idx"))).alias("l2_tokens"),
        F.max("n_tokens").alias("n_tokens"),
        F.max("app_number").alias("app_number"),
        F.max("filing_date").alias("filing_date"),
    )
    ok = (F.col("direct")
          | F.coalesce(F.size("l1_tokens") == F.col("n_tokens"), F.lit(False))
          | F.coalesce(F.size("l2_tokens") == F.col("n_tokens"), F.lit(False)))
    return grouped.where(ok).select("kind", "target", "record_id", "app_number", "filing_date")


def newest_first() -> list[Column]:
    """Hit order within a target: filing date descending with undated hits
    last, then app number; the record id makes the order total."""
    return [F.col("filing_date").desc_nulls_last(), F.col("app_number").asc_nulls_last(), F.col("record_id").asc()]
