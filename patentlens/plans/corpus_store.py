"""The stored corpus, kept up to date by merging newly received records.

Each version is one folder with the corpus (``rows``) and the list of feed
files it was built from (``files``).  When the feed has only gained files,
the next version merges their records into the last one, so a daily refresh
parses the day's records, not the whole history.  When a file was replaced or
removed, or a page arrived after its records, the corpus is built anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from patentlens.operators.corpus import corpus, refresh_corpus
from patentlens.session import definition_version, shared_dir, store_namespace
from patentlens.sources.raw import RawTables, spread
from patentlens.sources.sinks import newest_published, publish

FILE_KEY = ["table", "path", "length", "modified"]


def stored_corpus(spark: SparkSession, folder: str, raw: RawTables, version: str, payload: list[str]) -> DataFrame:
    """The corpus of the feed under ``folder``, whose files are at ``version``."""
    feed_id = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    base = f"{shared_dir(spark)}/patentlens/stored/{store_namespace(spark)}/corpus/{feed_id}"

    def write(run: str) -> None:
        feed_files(spark, folder).write.parquet(f"{run}/files")
        files = spark.read.parquet(f"{run}/files")
        last = newest_published(spark, base, definition_version())
        new = received_since(spark, raw, files, spark.read.parquet(f"{last}/files")) if last else None
        if new is None:
            rows = corpus(raw.app_records, raw.search_pages, payload)
        else:
            rows = refresh_corpus(spark.read.parquet(f"{last}/rows"), new, raw.search_pages, payload)
        rows.write.parquet(f"{run}/rows")

    return spread(spark.read.parquet(f"{publish(spark, base, version, write)}/rows"))


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the received records and their pages; contents are not read."""
    def files(table: str) -> DataFrame:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
            .load(f"{folder.rstrip('/')}/{table}.parquet")
        return found.selectExpr(f"'{table}' AS table", "path", "length", "modificationTime AS modified")
    return files("app_records").unionByName(files("search_pages"))


def received_since(spark: SparkSession, raw: RawTables, files: DataFrame, earlier: DataFrame) -> DataFrame | None:
    """The records in ``files`` that ``earlier`` did not list, or None when
    they alone do not tell how the corpus changed."""
    if not earlier.join(files, FILE_KEY, "left_anti").isEmpty():
        return None
    # Only the names of files added since the last version reach the driver.
    added: dict[str, list[str]] = {"app_records": [], "search_pages": []}
    for row in files.join(earlier, FILE_KEY, "left_anti").select("table", "path").collect():
        added[row["table"]].append(row["path"])
    if added["search_pages"]:
        pages = spark.read.schema(raw.search_pages.schema).parquet(*added["search_pages"]).select("page_id")
        known = [r["path"] for r in earlier.where("table = 'app_records'").select("path").collect()]
        if not spark.read.schema("page_id " + raw.app_records.schema["page_id"].dataType.simpleString()) \
                .parquet(*known).join(pages, "page_id", "left_semi").isEmpty():
            return None
    if not added["app_records"]:
        return raw.app_records.limit(0)
    return spread(spark.read.schema(raw.app_records.schema).parquet(*added["app_records"]))
