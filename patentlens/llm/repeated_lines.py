"""Removal of lines that repeat across or within documents, by winnowing.

A window is a shortest run of lines with at least ``least_words`` words: one
long line, or several short ones.  The smallest line hash of each window is
selected as a fingerprint, so two texts that share a window are sure to share
a fingerprint.  Only where a fingerprint occurs more than once are its
windows compared, each against the first place where the same window stands
anywhere.  A repeated run is a chain of overlapping windows, so comparing
every window around a fingerprint extends the match in both directions as far
as it goes.  All runs but the first are deleted.

Short lines also repeat among others that don't, so those with a letter or
digit are windows of their own beside the runs.  Lines of signs only, such as
a lone bracket, say nothing by themselves and go only with a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from patentlens.llm.common import KEY, cut, map_values, row_key, utf8

WINDOW = T.StructType([T.StructField("window", T.BinaryType()), T.StructField("first", T.IntegerType()),
                       T.StructField("last", T.IntegerType())])
FINGERPRINTS = [T.StructField("line", T.LongType()), T.StructField("windows", T.ArrayType(WINDOW))]


def fingerprints(text: bytes, least_words: int) -> dict[int, tuple[int, list[dict]]]:
    """Per selected line: its hash and the windows it was selected for."""
    lines = [(number, line.strip()) for number, line in enumerate(text.split(b"\n")) if line and not line.isspace()]
    hashes = [xxh3_64_intdigest(line) - (1 << 63) for _, line in lines]
    words = [len(line.split()) for _, line in lines]
    signs = [not any(map(str.isalnum, line.decode(errors="replace"))) for _, line in lines]
    selected: dict[int, tuple[int, list[dict]]] = {}

    def select(begin: int, end: int) -> None:
        lowest = min(range(begin, end), key=hashes.__getitem__)
        content = xxh3_128_digest(b"\n".join(line for _, line in lines[begin:end]))
        selected.setdefault(lowest, (hashes[lowest], []))[1].append(
            {"window": content, "first": lines[begin][0], "last": lines[end - 1][0]})

    end, held = 0, 0
    for begin in range(len(lines)):
        while end < len(lines) and held < least_words:
            held += words[end]
            end += 1
        if held >= least_words:
            select(begin, end)
        if words[begin] < least_words and not signs[begin]:
            select(begin, begin + 1)
        held -= words[begin]
    return selected


def repeated_runs(keyed: DataFrame, least_words: int) -> DataFrame:
    """(key, runs): the first and last lines of all windows that stood in an
    earlier place, by id and then by line."""
    def start():
        def compute(texts):
            rows, hashes, windows = [], [], []
            for row, value in enumerate(texts):
                for line, found in fingerprints(value, least_words).values():
                    rows.append(row)
                    hashes.append(line)
                    windows.append(found)
            return rows, [hashes, windows]
        return compute

    selected = cut(map_values(keyed, ["id", *KEY], utf8("text"), FINGERPRINTS, start))
    repeated = cut(selected.groupBy("line").agg(F.count("*").alias("places")).where("places > 1").select("line"))
    compared = selected.join(repeated, "line").select("id", *KEY, F.inline("windows"))
    place = F.struct("id", *KEY, "first")
    earliest = cut(compared.groupBy("window").agg(F.min(place).alias("earliest"), F.count("*").alias("places"))
                   .where("places > 1").select("window", "earliest"))
    return compared.join(earliest, "window").where(place != F.col("earliest")) \
        .groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 5,
                        removed: str | None = None) -> DataFrame:
    """``docs`` without the later copies of repeated lines.

    Lines are compared without the blanks at their ends, and blank lines are
    passed over.  Lines without a letter or digit go only as part of a repeated
    run of ``least_words`` words.  ``removed`` names a column with the number of lines taken
    out.  A null or empty text stays as it is.  Rows that repeat both id and
    text count as one document and keep equal texts.  An empty table gives an
    empty result.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id).alias("id"), F.col(text).alias("text"), *row_key(id, text))
    runs = repeated_runs(keyed, least_words)

    def start():
        def compute(values):
            texts, counts = [], []
            for value in values:
                if not value["runs"]:
                    texts.append(value["text"])
                    counts.append(0)
                    continue
                gone = {line for run in value["runs"] for line in range(run["first"], run["last"] + 1)}
                lines = value["text"].split("\n")
                texts.append("\n".join(line for number, line in enumerate(lines) if number not in gone))
                counts.append(len(gone))
            return None, [texts, counts]
        return compute

    fields = [T.StructField("left", T.StringType()), T.StructField("removed", T.LongType())]
    others = F.struct(*[F.col("doc")[name].alias(name) for name in docs.columns if name != text], F.lit(None).alias("no other column"))
    joined = keyed.join(runs, KEY, "left").withColumn("doc", others)
    cleaned = map_values(joined, ["doc"], F.struct("text", "runs"), fields, start)
    return cleaned.select(*[(F.col("left") if name == text else F.col("doc")[name]).alias(name) for name in docs.columns],
                          *([F.col("removed").alias(removed)] if removed else []))
