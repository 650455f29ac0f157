"""One feed folder opened for analysis: raw tables, cleaned targets, the
materialised corpus and the hits of a search, shared by the pipelines."""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.operators.numbering import number_within_groups
from patentlens.operators.search import match_targets, newest_first
from patentlens.plans.corpus_store import stored_corpus
from patentlens.session import definition_version, input_fingerprint, materialize, stored_table
from patentlens.sources.raw import RawTables, read_raw
from patentlens.sources.watchlists import read_watch_targets

# Default reporting date for "filings in the last 24 months".
DEFAULT_AS_OF = dt.date(2026, 12, 1)

# Corpus columns kept for the pipelines; the JSON text is kept for the name
# resolvers and the raw-hit export.
CORPUS_PAYLOAD = ["patent_number", "raw_status", "category", "filing_date", "owner", "firm", "notes",
                  "title", "l1", "l2", "codes", "doc"]

# Kinds searched in one pass: companies and firms in whole documents, keywords
# and codes in two short columns, which need no document to be read.
SEARCHED_TOGETHER = {"names": ["company", "firm"], "topics": ["keyword", "cpc"]}

# Per-kind caps of the project's searches.
SEARCH_LIMITS = {"company": 200, "keyword": 500, "cpc": 50, "firm": 400}


def numbered_hits(matches: DataFrame, targets: DataFrame) -> DataFrame:
    """Matches with their target's description, numbered newest first."""
    # The watch list is small; Spark's size threshold broadcasts it, and a
    # longer list falls back to a keyed shuffle join.
    described = matches.join(targets.select("kind", "target", "description"), ["kind", "target"])
    numbered = number_within_groups(described, ["kind", "target"], newest_first())
    return numbered.select("kind", "target", "description", "pos", "app_number", "record_id", "filing_date")


class Feed:
    """Lazily built views over one folder of feed tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw(self) -> RawTables:
        return read_raw(self.spark, self.folder)

    @cached_property
    def targets(self) -> DataFrame:
        return read_watch_targets(self.raw.watch_targets)

    @cached_property
    def corpus(self) -> DataFrame:
        """The current-state corpus as a stored table under the shared
        folder, read by every search and join; newly received records are
        merged into it."""
        return stored_corpus(self.spark, self.folder, self.raw, self.version("app_records", "search_pages"),
                             CORPUS_PAYLOAD)

    def _inputs(self, *names: str) -> list[str]:
        return [f"{self.folder.rstrip('/')}/{n}.parquet" for n in names]

    def version(self, *names: str) -> str:
        """The version of what is derived from these tables of the feed."""
        return f"{definition_version()}-{input_fingerprint(self.spark, self._inputs(*names))}"

    def _stored_hits(self, group: str) -> DataFrame:
        """The hits of the kinds of one group, numbered newest first per target,
        as a stored table: one search pass per version of the feed and watch
        lists, read by every search, table and report."""
        def build() -> DataFrame:
            targets = self.targets.where(F.col("kind").isin(SEARCHED_TOGETHER[group]))
            # Written once: the group sizes and the numbering both read it,
            # rather than each running the search again.
            return numbered_hits(materialize(match_targets(self.corpus, targets), "matches"), targets)
        key = f"_hits_{group}"
        if key not in self.__dict__:
            self.__dict__[key] = stored_table(build, self.spark, f"hits_{group}",
                                              self._inputs("app_records", "search_pages", "watch_targets"))
        return self.__dict__[key]

    def hits_of_kinds(self, kinds: list[str] | None = None) -> DataFrame:
        """Every hit of the given kinds, or of all; other kinds are not searched."""
        groups = [g for g, together in SEARCHED_TOGETHER.items() if kinds is None or set(kinds) & set(together)]
        out = reduce(DataFrame.unionByName, [self._stored_hits(g) for g in groups])
        return out if kinds is None else out.where(F.col("kind").isin(kinds))

    @property
    def all_hits(self) -> DataFrame:
        return self.hits_of_kinds()

    def hits(self, kinds: list[str] | None = None, limit: int | None = None) -> DataFrame:
        """(kind, target, description, pos, app_number, record_id, filing_date),
        numbered newest first per target; ``limit`` keeps ``pos < limit``.

        Numbering is per target, so a capped search of some kinds is the
        full numbering filtered on kind and position."""
        out = self.hits_of_kinds(kinds)
        if limit is not None:
            out = out.where(F.col("pos") < limit)
        return out

    def hit_rows(self, kind: str, limit: int | None = None, columns: list[str] | None = None,
                 records: DataFrame | None = None) -> DataFrame:
        """Hits of one kind joined to the columns they need of the corpus, or of
        ``records``, which hold at least every record that the kind can hit."""
        cols = columns or CORPUS_PAYLOAD
        payload = (self.corpus if records is None else records).select("record_id", *[c for c in cols if c != "filing_date"])
        # The narrow hits are looked up in memory, so that no documents are sorted.
        return self.hits([kind], limit).hint("shuffle_hash").join(payload, "record_id")

    @cached_property
    def vocabulary(self) -> list[dict]:
        from patentlens.operators.technology import load_vocabulary
        return load_vocabulary(self.raw.tech_terms)

    # Processed tables, stored once per version of the feed tables: every
    # report, ranking and dashboard of a kind reads the same stored table.
    def table(self, kind: str) -> DataFrame:
        from patentlens.plans import pipelines as P
        key = f"_table_{kind}"
        if key not in self.__dict__:
            self.__dict__[key] = stored_table(
                lambda: P.TABLES[kind](self), self.spark, f"table_{kind}",
                self._inputs("app_records", "search_pages", "watch_targets", "tech_terms"))
        return self.__dict__[key]
