"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one language and one kind of source.  Here every
measure's limits come from its own quantiles, held in mergeable KLL sketches
per (language, source): the sketches of a language's sources are merged for
sources with few documents, and those of all languages for rare languages.
A document fails when a measure lies far outside the bulk of its group, so a
group of sound documents loses none, however large it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import KEY, cut, map_values, row_key, small, utf8

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# ASCII blanks and the second and later bytes of a UTF-8 character.
NOT_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Measures that sound text keeps within limits, and the least distance from
# the median at which a value may count as an outlier.
MEASURES = {"word_length": 2.0, "symbol_share": 0.02, "punctuation_share": 0.05, "repeated_share": 0.3}

FIELDS = [T.StructField(name, T.LongType()) for name in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation")]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, repeated = set(), set()
    for window in windows:
        (repeated if window in seen else seen).add(window)
    count, covered = 0, 0
    for place, window in enumerate(windows):
        if window in repeated:
            count += place + 3 - max(place, covered)
            covered = place + 3
    return count


def measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, NOT_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(text) - len(text.translate(None, PUNCTUATION)))


def text_measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Counts of words, characters, symbols and repetitions per document."""
    def start():
        def compute(texts):
            rows = [measure(value) for value in texts]
            return None, list(zip(*rows)) if rows else [[] for _ in FIELDS]
        return compute

    return map_values(docs, keep, utf8(text), FIELDS, start)


def _shares() -> dict[str, Column]:
    def per(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return {"word_length": per("word_chars", "n_words"), "symbol_share": per("n_symbols", "word_chars"),
            "punctuation_share": per("n_punctuation", "word_chars"), "repeated_share": per("n_repeat_words", "n_words")}


def _limits(sketched: DataFrame, spread: float) -> DataFrame:
    """The lowest and highest accepted value of each measure per row of
    sketches: the median and ``spread`` times the distance to the quartiles."""
    limits = []
    for name, least in MEASURES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.5, 0.75))
        limits += [(middle - F.greatest(F.lit(least), spread * (middle - low))).alias(f"{name}_low"),
                   (middle + F.greatest(F.lit(least), spread * (high - middle))).alias(f"{name}_high")]
    return sketched.select(*[c for c in sketched.columns if c not in MEASURES], *limits)


def adaptive_limits(measured: DataFrame, spread: float = 8.0, least_documents: int = 100) -> DataFrame:
    """Accepted range of every measure per (language, source).

    One aggregation over the documents makes the sketches; the wider groups
    merge those, so no document is read again.  Groups of fewer than
    ``least_documents`` documents use the next wider group's limits.
    """
    groups = cut(measured.groupBy("language", "origin").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]))
    merged = [F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]
    own = _limits(groups, spread)
    languages = _limits(groups.groupBy("language").agg(*merged), spread)
    everything = _limits(groups.agg(*merged), spread)
    names = [f"{name}_{side}" for name in MEASURES for side in ("low", "high")]
    joined = own.alias("own").join(languages.alias("wide"), F.col("own.language").eqNullSafe(F.col("wide.language"))) \
        .join(F.broadcast(everything.alias("all")))
    return joined.select("own.language", "own.origin", *[
        F.when(F.col("own.documents") >= least_documents, F.col(f"own.{name}"))
        .when(F.col("wide.documents") >= least_documents, F.col(f"wide.{name}"))
        .otherwise(F.col(f"all.{name}")).alias(name) for name in names])


def quality_verdicts(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                     source: str = "source", extra: list[str] | None = None, spread: float = 8.0,
                     least_documents: int = 100) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words or more than half of the
    words in repeated three-word windows; such documents are neither kept nor
    used for the limits.  The others are kept when every measure lies within
    its group's limits.  ``extra`` names columns of ``docs`` to carry along.

    A null or empty text has no words and fails.  Null languages and sources
    form groups of their own.  An empty table gives an empty result.
    """
    columns = [docs[name].alias(f"carried_{i}") for i, name in enumerate([id, *(extra or [])])]
    carried = [f"carried_{i}" for i in range(len(columns))]
    named = docs.select(*columns, F.col(lang).alias("language"), F.col(source).alias("origin"), F.col(text).alias("body"))
    measured = cut(text_measures(named, [*carried, "language", "origin"], "body"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumns(_shares())
    limits = cut(adaptive_limits(measured.where(~F.col("base_failed")), spread, least_documents)).alias("limit")
    within = reduce(lambda a, b: a & b, [F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
                                         for name in MEASURES])
    judged = measured.alias("doc").join(
        small(limits), F.col("doc.language").eqNullSafe(F.col("limit.language"))
        & F.col("doc.origin").eqNullSafe(F.col("limit.origin")), "left")
    return judged.select(
        *[F.col(old).alias(new) for old, new in zip(carried, [id, *(extra or [])], strict=True)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
        *[F.col(name) for name in MEASURES])


def keep_sound_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                         source: str = "source") -> DataFrame:
    """The rows of ``docs`` whose verdict is to keep them."""
    names = docs.columns
    numbered = docs.select(*[docs[name].alias(f"column {i}") for i, name in enumerate(names)])
    at = {name: f"column {i}" for i, name in enumerate(names)}
    keyed = numbered.select("*", *row_key(at[id], at[text]))
    bad = cut(quality_verdicts(keyed, at[id], at[text], at[lang], at[source], extra=KEY).where(~F.col("kept"))
              .select(*KEY).distinct())
    return keyed.join(small(bad), KEY, "left_anti").select(*[F.col(at[name]).alias(name) for name in names])
