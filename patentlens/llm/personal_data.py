"""Personal data: fixed patterns, and contexts bootstrapped from their finds.

E-mail addresses, IP addresses, card and phone numbers are found by pattern
and checked.  These finds are the seeds of a graph that links the words
before a mention (its context) with the mention's text (its instance).
Confidence spreads over the graph in rounds: a context is as good for a kind
as the instances seen in it, an instance as good as its contexts.  A context
that has proved itself on enough known instances is trusted, and what stands
in it becomes known in turn, until no further context is trusted.  Mentions
of other text with a digit in it are reported where their context is trusted.

Everything is DataFrame expressions: mentions are rows, put in order once per
text, so a text with many of them costs hardly more per mention than one with few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlens.llm.common import KEY, cut, row_key, small

KINDS = ["email", "ip", "card", "phone"]

# The patterns accept what these plain forms accept; possessive quantifiers
# and the look-behinds (a run of characters is tried from its start or from
# the end of the previous match only) keep them linear on long runs.
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([\x20-]?[0-9])+
#   phone \+[0-9][\x20().0-9-]+[0-9]
#   other a run of [A-Za-z0-9._@+-] with a digit in it, up to its last letter
#         or digit; join_groups puts numbers written in several groups together
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": r"(?<![A-Za-z0-9._@+-])[A-Za-z._@+-]*+[0-9](?:[._@+-]*+[A-Za-z0-9])*+",
}
# A text without a match of this has no match of the pattern.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "other": "[0-9]"}

# In a text read backwards: the blanks and brackets before a mention and two words.
LAST_WORDS = r"^[\s(]*+\S*+\s*+\S*+"

# What may stand between two groups of digits of one number: brackets, hyphens
# and single blanks.
BETWEEN_GROUPS = r"^(?:[()-]|\x20(?!\x20)){1,4}$"

# Shorter texts, such as "12", stand in contexts of every sort, so they are
# reported in a trusted context but do not speak for another one.
TELLING_CHARACTERS = 6


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", ~value.rlike(r"(^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(\.|$)"))
            .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(10, 15))
            .otherwise(True))


def _pieces(text: str, kind: str) -> Column:
    """The text cut at the kind's matches: per match the length of the text
    before it, the end of that text, and the match."""
    pattern = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1),
                       lambda gap: F.struct(F.length(gap).alias("gap"), F.reverse(F.regexp_extract(F.reverse(gap), LAST_WORDS, 0)).alias("before")))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.col(text).rlike(NEEDED[kind]), F.arrays_zip(gaps.alias("gaps"), found.alias("found")))


def find_mentions(docs: DataFrame, text: str) -> DataFrame:
    """One row per match of every pattern, valid or not, with its place in
    code points (``start`` included, ``end`` not) and the text before it."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), _pieces(text, kind).alias("pieces")) for kind in PATTERNS])
    cut_texts = docs.select(*KEY, F.explode(kinds).alias("cut")).where("cut.pieces is not null")
    matches = cut_texts.select(*KEY, "cut.kind", F.posexplode("cut.pieces").alias("number", "piece")) \
        .select(*KEY, "kind", "number", F.col("piece.gaps.gap").alias("gap"), F.col("piece.gaps.before").alias("before"),
                F.col("piece.found").alias("value")) \
        .where("value is not null").dropDuplicates([*KEY, "kind", "number"])
    up_to_here = Window.partitionBy(*KEY, "kind").orderBy("number")
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(up_to_here))
    return placed.select(*KEY, "kind", "number", (F.col("end") - F.length("value")).alias("start"), "end", "before", "value",
                         _valid(F.col("kind"), F.col("value")).alias("valid"))


def join_groups(mentions: DataFrame) -> DataFrame:
    """The mentions with those that are neighbouring groups of digits of one
    number, like ``(582) 555 0199``, joined into one."""
    in_order = Window.partitionBy(*KEY).orderBy("number")
    goes_on = (F.lag("number").over(in_order) == F.col("number") - 1) & F.lag("value").over(in_order).rlike("[0-9]$") \
        & F.col("value").rlike("^[0-9-][0-9.-]*$") & F.col("before").rlike(BETWEEN_GROUPS)
    first = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("number"))
    return mentions.withColumn("first", first).withColumn("first", F.last("first", True).over(in_order)) \
        .groupBy(*KEY, "first").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("before", "number").alias("before"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "value"))), lambda m: m["value"]), " ")
            .alias("value"))


def outside_matches(mentions: DataFrame, kept: Column, taken: Column) -> DataFrame:
    """The mentions ``kept`` that no mention ``taken`` overlaps: the furthest
    end of those that begin earlier and the next begin of the others decide."""
    forwards = Window.partitionBy(*KEY).orderBy("start", kept)
    backwards = Window.partitionBy(*KEY).orderBy(F.desc("start"))
    reached = F.max(F.when(taken, F.col("end"))).over(forwards)
    following = F.min(F.when(taken, F.col("start"))).over(backwards)
    return mentions.where(kept | taken).withColumns({"reached": reached, "following": following}) \
        .where(kept & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("following", "end") >= F.col("end"))) \
        .drop("reached", "following")


def contexts_before(before: Column) -> Column:
    """The last word and the last two words of a text, without the blanks and
    opening brackets that follow them."""
    words = F.filter(F.split(F.regexp_replace(F.lower(before), r"[\s(]+$", ""), r"\s+"), lambda word: word != "")
    return F.transform(F.filter(F.array(F.lit(1), F.lit(2)), lambda length: F.size(words) >= length),
                       lambda length: F.struct(length.alias("words"), F.array_join(F.slice(words, -length, length), " ").alias("context")))


def learn_contexts(mentions: DataFrame, seeds: DataFrame, rounds: int, least_seeds: int, least_confidence: float) -> DataFrame:
    """(words, context, learned, confidence) of all trusted contexts.

    ``mentions`` has the words, context and instance of every mention, and
    ``seeds`` the instances of each kind.  Contexts of one and of two words
    share what is known, but confidence spreads among each of them alone.
    """
    links = cut(mentions.groupBy("words", "context", "instance").agg(F.count("*").alias("mentions")))
    totals = cut(links.groupBy("words", "context").agg(F.sum("mentions").alias("total")))
    known = cut(seeds.select("instance", "kind", F.lit(1.0).alias("belief"), F.lit(True).alias("known")).distinct())
    lengths = F.explode(F.array(F.lit(1), F.lit(2))).alias("words")
    place = ["words", "context", "kind"]
    trusted = None
    while True:
        sure = known.select("*", lengths)
        beliefs = sure
        for _ in range(rounds):
            contexts = cut(links.join(beliefs, ["words", "instance"]).groupBy(*place).agg(
                F.sum(F.col("mentions") * F.col("belief")).alias("held"), F.count_if("known").alias("support"))
                .join(totals, ["words", "context"]).select(*place, "support", (F.col("held") / F.col("total")).alias("confidence")))
            new = links.join(contexts, ["words", "context"]).groupBy("instance", "kind", "words").agg(
                (F.sum(F.col("mentions") * F.col("confidence")) / F.sum("mentions")).alias("belief"))
            beliefs = sure.unionByName(new.join(sure, ["instance", "kind", "words"], "left_anti").withColumn("known", F.lit(False)))
        proved = contexts.where((F.col("support") >= least_seeds) & (F.col("confidence") >= least_confidence))
        added = cut(proved if trusted is None else proved.join(trusted, place, "left_anti"))
        trusted = added if trusted is None else cut(trusted.unionByName(added))
        if added.isEmpty():
            return trusted.groupBy("words", "context").agg(
                F.max_by(F.struct("kind", "confidence"), F.struct("confidence", "support", "kind")).alias("best")) \
                .select("words", "context", F.col("best.kind").alias("learned"), "best.confidence")
        found = links.where(F.length("instance") >= TELLING_CHARACTERS).join(added, ["words", "context"]) \
            .select("instance", "kind", F.col("confidence").alias("belief"), F.lit(True).alias("known"))
        known = cut(known.unionByName(found).groupBy("instance", "kind", "known").agg(F.max("belief").alias("belief")))


def personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", rounds: int = 2, least_seeds: int = 5,
                  least_confidence: float = 0.8) -> DataFrame:
    """One row per document with all its personal data.

    ``n_email`` to ``n_phone`` count the pattern finds, ``base_spans`` lists
    them and ``spans`` adds what the contexts found, as ``kind:start:end`` in
    order of place, joined by commas.  The last word before a mention and the
    last two are its contexts; one is trusted from ``least_seeds`` different
    known instances and ``least_confidence`` on, which spreads for ``rounds``
    rounds each time that more is known.  An address, phone number or card number that a
    pattern matched but its check refused is never reported.

    A null or empty text has no spans (empty strings, zero counts), and an
    empty table gives an empty result.  Repeated rows get equal results.
    """
    keyed = docs.select(F.col(id).alias("id"), *row_key(id, text), F.coalesce(F.col(text), F.lit("")).alias("body"))
    mentions = cut(find_mentions(keyed, "body"))
    base = mentions.where("kind != 'other' and valid")
    # A card's pattern also matches short numbers, which say nothing about cards.
    refused = (F.col("kind") != "card") | (F.length(F.regexp_replace("value", "[^0-9]", "")) >= 14)
    free = outside_matches(mentions, F.col("kind") == "other", (F.col("kind") != "other") & refused)
    candidates = cut(join_groups(free).select(*KEY, "start", "end", contexts_before(F.col("before")).alias("contexts"),
                                              F.lower("value").alias("instance")))
    seeds = base.select(contexts_before(F.col("before")).alias("contexts"), F.lower("value").alias("instance"), "kind")
    graph = seeds.select("instance", F.inline("contexts")).unionByName(candidates.select("instance", F.inline("contexts")))
    trusted = learn_contexts(graph, seeds.select("instance", "kind"), rounds, least_seeds, least_confidence)
    learned = candidates.select(*KEY, "start", "end", F.inline("contexts")).join(small(cut(trusted)), ["words", "context"]) \
        .groupBy(*KEY, "start", "end").agg(F.max_by("learned", F.struct("words", "confidence")).alias("learned"))

    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind", "base")
    spans = base.select(*KEY, "start", "end", "kind", F.lit(True).alias("base")).unionByName(
        learned.select(*KEY, "start", "end", F.col("learned").alias("kind"), F.lit(False).alias("base"))) \
        .groupBy(*KEY).agg(F.sort_array(F.collect_list(span)).alias("found"))

    def listed(found: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","),
                          F.lit(""))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))), F.lit(0)).cast("long")
    return keyed.select("id", *KEY).join(spans, KEY, "left").select(
        F.col("id").alias(id), *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        listed(F.filter("found", lambda s: s["base"])).alias("base_spans"), listed(F.col("found")).alias("spans"))
