"""Files of earlier, file-based project folders, held as rows of a table
(file_id, path, content): search results as JSON arrays, processed tables as
CSV, and watch lists as CSV.

A file is parsed where its row lies and exploded into typed rows, so many
files are read in parallel and none passes the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.functions.dates import parse_feed_date
from patentlens.functions.jsontext import STRING_BODY
from patentlens.functions.text import strip_ws
from patentlens.operators import records as R
from patentlens.sources.sinks import DESCRIBED_KINDS, TARGET_TAGS

# File names of each kind, as regular expressions on the last part of the path.
RAW_HIT_NAMES = {"company": r"company_.*_raw\.json", "keyword": r"kw_.*_raw\.json",
                 "cpc": r"cpc_.*_raw\.json", "firm": r"firm_.*_raw\.json"}
PROCESSED_NAMES = {"company": r".*_diligence_data\.csv", "keyword": r"tech_.*_landscape\.csv",
                   "cpc": r"cpc_.*_landscape\.csv", "firm": r"firm_.*_profile\.csv"}
WATCH_LIST_NAMES = {"company": r"companies\.csv", "keyword": r"tech_keywords\.csv",
                    "cpc": r"cpc_codes\.csv", "firm": r"law_firms\.csv"}

# Columns of the imported processed tables with the headers that can hold them.
PROCESSED_COLUMNS = {
    "target": ["target_company", "keyword", "cpc_code", "target_firm"],
    "description": ["technology_category", "technology"],
    "app_number": ["app_number"],
    "patent_number": ["patent_number"],
    "filing_date": ["filing_date"],
    "raw_status": ["raw_status"],
    "category": ["business_category", "lifecycle_category", "pipeline_status"],
    "title": ["title"],
    "law_firm": ["law_firm"],
    "attorney_notes": ["attorney_notes"],
    "company": ["company", "corporate_client"],
    "tech_area": ["tech_area"],
}

# A field: quoted (quotes inside are doubled), or plain text up to a comma or line end.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"|\z)[^,\n]*+|[^",\n][^,\n]*+|)'
_LINE = rf"{_FIELD}(?:,{_FIELD})*+"


def files_of_kind(saved_files: DataFrame, names: dict[str, str]) -> DataFrame:
    """The files whose name matches one of ``names``, tagged with its kind."""
    name = F.substring_index("path", "/", -1)
    kind = F.coalesce(*[F.when(name.rlike(rf"(?s)\A{pattern}\z"), F.lit(kind)) for kind, pattern in names.items()])
    return saved_files.withColumn("kind", kind).where(F.col("kind").isNotNull())


# ---------------------------------------------------------------------------
# Search results
# ---------------------------------------------------------------------------

def read_raw_hit_files(saved_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hits, quarantine) of the saved search results.

    ``hits`` has one row per array element that is a JSON object, with its
    0-based place in the file; ``quarantine`` lists the files whose content is
    not a JSON array, with the reason."""
    files = files_of_kind(saved_files, RAW_HIT_NAMES)
    # Read as the only element of an outer array, text after the end is an error.
    alone = F.from_json(F.concat(F.lit("["), "content", F.lit("]")), "array<string>", R.STRICT_JSON)
    is_array = F.col("content").rlike(r"\A\s*\[") & F.coalesce(F.size(alone) == 1, F.lit(False))
    files = files.withColumn("is_array", F.coalesce(is_array, F.lit(False)))
    quarantine = files.where(~F.col("is_array")).select(
        "file_id", "path", F.when(strip_ws(F.coalesce("content", F.lit(""))) == "", F.lit("empty file"))
        .when(~F.col("content").rlike(r"\A\s*\["), F.lit("not a JSON array"))
        .otherwise(F.lit("broken JSON")).alias("reason"))

    # With a mark at the start of every string, only objects start with a brace.
    marked = F.regexp_replace("content", STRING_BODY, '"~$1"')
    elements = files.where("is_array").select(
        F.col("file_id").alias("record_id"), "kind", F.posexplode(F.arrays_zip(
            F.from_json("content", "array<string>", R.STRICT_JSON).alias("doc"),
            F.from_json(marked, "array<string>", R.STRICT_JSON).alias("marked"))).alias("pos", "element")) \
        .where(F.col("element.marked").startswith("{")).select("record_id", "kind", "pos", "element.doc")
    # The fields of a search result are those of a received wrapper record.
    tagged = elements.withColumn("envelope", F.lit(R.WRAPPER)) \
        .withColumn("page_id", F.lit(None).cast("bigint")).withColumn("received_at", F.lit(None).cast("timestamp"))
    tags = F.from_json("doc", ", ".join(f"{t} string" for t in [*TARGET_TAGS.values(), "Search_Target_Technology"]))
    rows = R.wrapper_fields(tagged).withColumn("tags", tags)
    target = F.coalesce(*[F.when(F.col("kind") == kind, F.col(f"tags.{tag}")) for kind, tag in TARGET_TAGS.items()],
                        F.lit("Unknown"))
    description = F.when(F.col("kind").isin(DESCRIBED_KINDS), F.col("tags.Search_Target_Technology"))
    hits = rows.select(F.col("record_id").alias("file_id"), "pos", "kind", target.alias("target"),
                       description.alias("description"), "app_number", "patent_number", "filing_date", "raw_status",
                       "category", "owner", "firm", "notes", "title")
    return hits, quarantine


# ---------------------------------------------------------------------------
# CSV files
# ---------------------------------------------------------------------------

def _fields(line: Column) -> Column:
    """The fields of one CSV line: quotes removed, an empty field null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.transform(raw, lambda f: F.nullif(
        F.when(f.startswith('"'), F.replace(F.regexp_replace(f, r'\A"|"\z', ""), F.lit('""'), F.lit('"')))
        .otherwise(f), F.lit("")))


def csv_rows(files: DataFrame) -> DataFrame:
    """(file_id, kind, header, pos, fields): the data rows of CSV files.

    Blank lines are ignored, the first other line is the header, and ``pos``
    counts the data rows from 0.  Header names are trimmed, in lower case."""
    lines = F.transform(F.regexp_extract_all("content", F.lit(_LINE), 0), lambda x: F.regexp_replace(x, r"\r\z", ""))
    lines = F.filter(lines, lambda x: strip_ws(x) != "")
    rows = files.select("file_id", "kind", lines.alias("lines")) \
        .withColumn("header", F.transform(_fields(F.get("lines", 0)), lambda name: F.lower(strip_ws(name)))) \
        .select("file_id", "kind", "header", F.posexplode("lines").alias("line_no", "line"))
    return rows.where("line_no > 0").select("file_id", "kind", "header", (F.col("line_no") - 1).alias("pos"),
                                            _fields(F.col("line")).alias("fields"))


def read_processed_files(saved_files: DataFrame) -> DataFrame:
    """The rows of all saved processed tables in one typed table.

    Columns are found by their header in any order; a column that a file
    lacks is null.  Values stay as saved, but for the filing date."""
    def value(headers: list[str]) -> Column:
        return F.coalesce(*[F.get("fields", F.array_position("header", F.lit(h)).cast("int") - 1) for h in headers])

    values = {name: value(headers) for name, headers in PROCESSED_COLUMNS.items()}
    values["filing_date"] = parse_feed_date(values["filing_date"])
    return csv_rows(files_of_kind(saved_files, PROCESSED_NAMES)) \
        .select("file_id", "pos", "kind", *[v.alias(name) for name, v in values.items()])


def read_watch_list_files(saved_files: DataFrame) -> DataFrame:
    """(file_id, kind, target, description) of the saved watch lists.

    The first column is the target and the second its description, whatever
    the header calls them.  Commented and empty targets go, and the first row
    of a repeated target counts."""
    rows = csv_rows(files_of_kind(saved_files, WATCH_LIST_NAMES)).select(
        "file_id", "kind", "pos", strip_ws(F.get("fields", 0)).alias("target"),
        F.nullif(strip_ws(F.get("fields", 1)), F.lit("")).alias("description"))
    rows = rows.where((F.col("target") != "") & ~F.col("target").startswith("#"))
    return rows.groupBy("file_id", "kind", "target").agg(F.min_by("description", "pos").alias("description"))
