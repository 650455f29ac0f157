"""Language identification with a Bloom filter that answers for all languages.

The filter is a table of bit masks, one bit per language.  An n-gram's masks
at its hashed slots are and-ed, which leaves the bits of all languages that
hold the n-gram in one look-up (the filter of each language is one bit slice
of the table).  A document counts these bits over all its n-grams, corrects
each count for the false positives that the slice's fill lets through, and
takes the language with the most n-grams left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import cut, map_values, small

LENGTHS = (2, 3, 4)
HASHES = 2
UNKNOWN = "und"
# Multipliers that turn a code-point sequence into slots of the table.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def ngram_codes(text: str, letters: np.ndarray) -> np.ndarray:
    """64-bit codes of all n-grams of the lower-cased text; a run of anything
    but letters counts as one blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = letters[points]
    used = letter.copy()
    used[1:] |= letter[:-1]
    used[0] = True
    points = np.where(letter, points, 32)[used].astype(np.uint64)
    codes, code = [], np.zeros(len(points), np.uint64)
    for n in range(1, min(max(LENGTHS), len(points)) + 1):
        code = (code[:len(points) - n + 1] + points[n - 1:]) * STEP
        code ^= code >> np.uint64(31)
        if n in LENGTHS:
            codes.append(code)
    return np.concatenate(codes) if codes else code[:0]


def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def slots(codes: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of each code in a table of ``size`` (a power of two) masks."""
    mixed = codes * MIX
    bits = np.uint64(size.bit_length() - 1)
    return [(mixed >> (np.uint64(64) - bits * np.uint64(i + 1))) & np.uint64(size - 1) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  # (words of 64 languages, slots)

    def __post_init__(self):
        fill = np.array([np.mean(self.slice(i) != 0) for i in range(len(self.languages))])
        self.false_positives = fill ** HASHES

    def slice(self, language: int) -> np.ndarray:
        return self.masks[language // 64] & np.uint64(1 << language % 64)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Per language: the corrected number of these n-grams that it holds."""
        first, *others = slots(codes, self.masks.shape[1])
        counts = []
        for word, table in enumerate(self.masks):
            held = table[first]
            for other in others:
                held &= table[other]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                counts.append(np.count_nonzero(held & np.uint64(1 << bit)))
        expected = self.false_positives
        return np.maximum((np.array(counts) - expected * len(codes)) / np.maximum(1 - expected, 1e-9), 0)


def sample_by_language(labelled: DataFrame, id: str, text: str, lang: str, documents: int) -> DataFrame:
    """About ``documents`` documents of each language (all, where there are
    fewer), picked by the hash of their id."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")) \
        .select(F.col(lang).alias("language"), F.col(text).alias("body"), F.xxhash64(F.lit("draw"), id).alias("draw"))
    sizes = usable.groupBy("language").agg(F.count("*").alias("size"))
    draws = 1_000_000
    return usable.join(small(cut(sizes)), "language") \
        .where(F.pmod("draw", F.lit(draws)) * F.col("size") < draws * documents).select("language", "size", "body")


def fit_language_filter(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                        sample_documents: int = 1000, least_share: float = 0.5, slot_bits: int = 19) -> LanguageFilter:
    """Fill a filter from labelled documents.

    About ``sample_documents`` documents of each language are used.  A
    language holds an n-gram if its relative frequency there is at least
    ``least_share`` of that in the language that uses it most.  The filter has
    2 ** ``slot_bits`` slots, or more if a language holds so many n-grams that
    they would fill over a quarter of them.  Rows without a letter or without
    a language are passed over.
    """
    def start():
        letters = letter_table()

        def compute(texts):
            rows, codes, counts = [], [], []
            for row, value in enumerate(texts):
                code, count = np.unique(ngram_codes(value, letters), return_counts=True)
                rows += [row] * len(code)
                codes.append(code.view(np.int64))
                counts.append(count)
            return rows, [np.concatenate(codes), np.concatenate(counts)] if rows else [[], []]
        return compute

    fields = [T.StructField("code", T.LongType()), T.StructField("count", T.LongType())]
    sample = sample_by_language(labelled, id, text, lang, sample_documents)
    counted = map_values(sample, ["language", "size"], F.col("body"), fields, start) \
        .groupBy("language", "code").agg(F.max("size").alias("size"), F.sum("count").alias("count"))
    share = counted.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("language")))
    held = share.withColumn("most", F.max("share").over(Window.partitionBy("code"))) \
        .where(F.col("share") >= least_share * F.col("most")).select("language", "size", "code").toArrow()

    size_of = dict(zip(held["language"].to_pylist(), held["size"].to_pylist()))
    languages = sorted(size_of, key=lambda language: (-size_of[language], language))
    codes, of = held["code"].to_numpy().view(np.uint64), np.array(held["language"].to_pylist())
    most = max((int(np.count_nonzero(of == language)) for language in languages), default=0)
    masks = np.zeros((len(languages) // 64 + 1, 1 << max(slot_bits, (4 * HASHES * most).bit_length())), np.uint64)
    for number, language in enumerate(languages):
        for slot in slots(codes[of == language], masks.shape[1]):
            masks[number // 64, slot] |= np.uint64(1 << number % 64)
    return LanguageFilter(languages, masks)


def predict_languages(docs: DataFrame, fitted: LanguageFilter, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` for every row.

    ``score`` is the winner's part of all languages' corrected counts.  A
    null text, one without a letter, or any text when no language was learned
    gives ``und`` and score 0.  Ties, and texts of unknown n-grams alone, go
    to the language with the most documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast((fitted.languages, fitted.masks))

    def start():
        letters, model = letter_table(), LanguageFilter(*shared.value)

        def compute(texts):
            names, scores = [], []
            for value in texts:
                codes = ngram_codes(value or "", letters)
                if not len(codes) or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = model.scores(codes)
                best = int(np.argmax(counts))
                names.append(model.languages[best])
                scores.append(float(counts[best] / counts.sum()) if counts[best] else 0.0)
            return None, [names, scores]
        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_values(docs, keep, F.col(text), fields, start)
