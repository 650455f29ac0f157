"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and works on everything that the one
before it kept.  ``run`` stores each stage's result as Parquet in the shared
folder that ``spark.checkpoint.dir`` names, so a lost executor or a restart
of a stage costs a re-read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.llm.byte_pair import decode_ids, encode_texts, load_ranks
from patentlens.llm.jobs import read_documents
from patentlens.llm.mixture import mix_sources, tempered_weights
from patentlens.llm.near_duplicates import drop_near_duplicates
from patentlens.llm.quality import keep_sound_documents
from patentlens.llm.repeated_lines import drop_repeated_lines
from patentlens.session import fresh_dir

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return keep_sound_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stood earlier; those left empty go."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long")) \
        .select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to the sources' target weights, in random order."""
    return mix_sources(docs, tempered_weights(docs))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, and the
    digest of the text that they decode to."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(docs, ranks, ["doc_id", "lang", "source"])
    return decode_ids(encoded, ranks, encoded.columns).select(*encoded.columns, F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", quality),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
