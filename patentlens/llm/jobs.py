"""The document operators applied to the ``documents`` table of a folder.

Each job takes (spark, folder) and returns one row per document, or per copy
of a document for the mixture, with the operator's result in a short form.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.llm.byte_pair import decode_ids, encode_texts, load_ranks
from patentlens.llm.language import fit_language_filter, predict_languages
from patentlens.llm.lexical_search import best_documents
from patentlens.llm.licences import licence_labels
from patentlens.llm.mixture import mix_sources, tempered_weights
from patentlens.llm.near_duplicates import near_duplicate_groups
from patentlens.llm.personal_data import personal_data
from patentlens.llm.quality import quality_verdicts
from patentlens.llm.repeated_lines import drop_repeated_lines
from patentlens.llm.repeated_passages import drop_repeated_passages
from patentlens.llm.token_counts import count_prefix_tokens, fit_to_budget, load_pieces


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def held_out(id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by the checksum of their id, that no
    language model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: documents repeated so that each source's share
    follows the square root of its size, shuffled over the whole table."""
    docs = read_documents(spark, folder)
    return mix_sources(docs, tempered_weights(docs), copy="copy")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in 200-byte strings that stand in more
    than one place, and the digest of what is left."""
    return drop_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    found = personal_data(read_documents(spark, folder))
    return found.withColumn("base_spans", F.sha2("base_spans", 256)).withColumnRenamed("base_spans", "base_sha256")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licence_labels(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters
    of the labelled ones."""
    docs = read_documents(spark, folder)
    model = fit_language_filter(docs.where(~held_out()))
    return predict_languages(docs.withColumn("held_out", held_out()), model, ["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    return quality_verdicts(read_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stood earlier in the corpus."""
    return drop_repeated_lines(read_documents(spark, folder), removed="n_removed_lines")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder), words=4, percent=85)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                    ranks_file: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the
    text that they decode to.  The folder of rank files defaults to the
    environment variable TOKENIZER_DIR."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ranks_file))
    encoded = encode_texts(read_documents(spark, folder), ranks, ["doc_id"])
    return decode_ids(encoded, ranks, ["doc_id", "ids"]).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_neighbours(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The documents that share most with each benchmark item, best first, to
    find leaked items and training text on their subjects."""
    return best_documents(spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"), read_documents(spark, folder), k)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          model_file: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """Number of tokens of every document, whether it exceeds a model's limit,
    and how many of its characters fit.  The folder of model files defaults to
    the environment variable TOKENIZER_DIR."""
    pieces = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model_file))
    docs = read_documents(spark, folder).select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = count_prefix_tokens(docs, pieces, ["doc_id", "n_bytes"])
    return fit_to_budget(counted, limit, ["doc_id", "n_bytes", "n_tokens"]).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
