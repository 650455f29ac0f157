"""Writers and readers for the job outputs: processed tables as CSV, text
reports, and raw hits as JSON lines.

Outputs are published by version of their input (:func:`publish`): files are
written to a hidden folder that gets its final name once it is complete.  A
rerun on the same input finds the version and writes nothing, and a run that
was stopped leaves nothing that readers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.functions.jsontext import NUMBER, STRING_BODY
from patentlens.functions.text import slug
from patentlens.operators.numbering import number_within_groups
from patentlens.session import intermediates_removed

# Output column names of the processed CSV files, per kind, in file order.
CSV_HEADERS = {
    "company": [("target_company", "Target_Company"), ("app_number", "App_Number"),
                ("patent_number", "Patent_Number"), ("filing_date", "Filing_Date"), ("raw_status", "Raw_Status"),
                ("law_firm", "Law_Firm"), ("attorney_notes", "Attorney_Notes"), ("title", "Title"),
                ("business_category", "Business_Category")],
    "keyword": [("keyword", "Keyword"), ("technology_category", "Technology_Category"), ("company", "Company"),
                ("app_number", "App_Number"), ("filing_date", "Filing_Date"), ("raw_status", "Raw_Status"),
                ("law_firm", "Law_Firm"), ("attorney_notes", "Attorney_Notes"), ("title", "Title"),
                ("lifecycle_category", "Lifecycle_Category")],
    "cpc": [("technology", "Technology"), ("cpc_code", "CPC_Code"), ("company", "Company"),
            ("law_firm", "Law_Firm"), ("filing_date", "Filing_Date"), ("raw_status", "Raw_Status"),
            ("business_category", "Business_Category")],
    "firm": [("target_firm", "Target_Firm"), ("app_number", "App_Number"), ("filing_date", "Filing_Date"),
             ("raw_status", "Raw_Status"), ("pipeline_status", "Pipeline_Status"), ("title", "Title"),
             ("tech_area", "Tech_Area"), ("corporate_client", "Corporate_Client")],
}
TARGET_COLUMN = {"company": "target_company", "keyword": "keyword", "cpc": "cpc_code", "firm": "target_firm"}
# File names of processed tables written one file per target, per kind.
LEGACY_NAMES = {"company": "*_diligence_data.csv", "keyword": "tech_*_landscape.csv",
                "cpc": "cpc_*_landscape.csv", "firm": "firm_*_profile.csv"}

# CSV settings that keep values exactly: quotes doubled, white space kept,
# an empty string written as "" so that only an empty field reads as null.
_CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "emptyValue": '""', "nullValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
              "encoding": "UTF-8"}
# On read, Spark nulls any value equal to nullValue, and a quoted "" reads as
# emptyValue; a marker no field holds as nullValue keeps "" an empty string
# while an unquoted empty field still reads as null.
_READ_NULL_MARKER = "\u0000null\u0000"
_CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": _READ_NULL_MARKER,
             "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "mode": "FAILFAST"}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish(spark: SparkSession, out_dir: str, version: str, write: Callable[[str], None]) -> str:
    """The folder of this version under ``out_dir``, filled by ``write(folder)``
    unless an earlier run has published it."""
    final = f"{out_dir.rstrip('/')}/version={version}"
    fs, target, jvm = _hadoop_fs(spark, final)
    if not fs.exists(target):
        staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
        with intermediates_removed(spark):
            write(staging)
        # Another run may have published the same version meanwhile.
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target) and not fs.exists(target):
            raise OSError(f"could not move {staging} to {final}")
    return final


def newest_published(spark: SparkSession, out_dir: str, prefix: str) -> str | None:
    """The last published folder under ``out_dir`` whose version starts with ``prefix``."""
    fs, _, jvm = _hadoop_fs(spark, out_dir)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/version={prefix}*")) or []
    newest = max(found, key=lambda s: s.getModificationTime(), default=None)
    return newest and newest.getPath().toString()


# ---------------------------------------------------------------------------
# Processed tables
# ---------------------------------------------------------------------------

def _csv_frame(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in CSV_HEADERS[kind]]
    return df.select(slug(F.lit(kind), F.col(TARGET_COLUMN[kind])).alias("slug"), *cols, F.col("pos").alias("Pos"))


def write_processed(df: DataFrame, kind: str, run_dir: str) -> None:
    """Write one processed table under ``run_dir/kind/slug=.../``, rows in
    filing-date order (newest first, undated last), then hit position.

    Rows are range partitioned on (slug, order), so a large target is
    written by several tasks into several sorted files whose names follow
    the order, instead of by one task.
    """
    frame = _csv_frame(df, kind)
    order = [F.col("slug").asc(), F.col("Filing_Date").desc_nulls_last(), F.col("Pos").asc()]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frame = frame.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    frame.write.options(**_CSV_WRITE).partitionBy("slug").mode("errorifexists").csv(f"{run_dir}/{kind}")


def _csv_schema(kind: str, with_pos: bool) -> str:
    fields = [f"{dst} {'date' if src == 'filing_date' else 'string'}" for src, dst in CSV_HEADERS[kind]]
    if with_pos:
        fields.append("Pos int")
    return ", ".join(fields)


def read_processed(spark: SparkSession, run_dir: str, kind: str) -> DataFrame:
    """Read a processed table written by :func:`write_processed` back to its
    column names, with typed dates and positions."""
    df = spark.read.options(**_CSV_READ).schema(_csv_schema(kind, True) + ", slug string") \
        .csv(f"{run_dir}/{kind}")
    return df.select(*[F.col(dst).alias(src) for src, dst in CSV_HEADERS[kind]], F.col("Pos").alias("pos"))


def read_legacy_processed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read per-target files named like ``{slug}_diligence_data.csv``; they
    carry no position, so ``pos`` is assigned per target by filing date
    descending (undated last), then the other columns ascending."""
    df = spark.read.options(**_CSV_READ).schema(_csv_schema(kind, False)) \
        .csv(f"{folder.rstrip('/')}/{LEGACY_NAMES[kind]}")
    df = df.select(*[F.col(dst).alias(src) for src, dst in CSV_HEADERS[kind]])
    target = TARGET_COLUMN[kind]
    rest = [F.col(src).asc_nulls_first() for src, _ in CSV_HEADERS[kind] if src not in (target, "filing_date")]
    return number_within_groups(df, [target], [F.col("filing_date").desc_nulls_last(), *rest])


def count_processed_rows(spark: SparkSession, run: str) -> DataFrame:
    """(kind, target, row_count) of the four processed tables under ``run``."""
    counts = None
    for kind in CSV_HEADERS:
        back = read_processed(spark, run, kind)
        c = back.groupBy(F.col(TARGET_COLUMN[kind]).alias("target")).agg(F.count("*").alias("row_count")) \
            .select(F.lit(kind).alias("kind"), "target", "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------------------
# Text reports
# ---------------------------------------------------------------------------

def write_reports(reports: DataFrame, kind: str, target_col: str, run: str) -> None:
    """One UTF-8 text file per target, under ``slug=.../target=.../`` so that
    two targets sharing a slug keep separate files."""
    frame = reports.select(slug(F.lit(kind), F.col(target_col)).alias("slug"),
                           F.col(target_col).alias("target"), F.col("report").alias("value"))
    frame.repartition("slug", "target").write.partitionBy("slug", "target").mode("errorifexists").text(run)


def read_reports(spark: SparkSession, run_dir: str, target_col: str) -> DataFrame:
    """Read reports back byte for byte: each file whole, minus the one line
    end the text writer appends."""
    df = spark.read.schema("value string, slug string, target string").text(run_dir, wholetext=True)
    return df.select(F.col("target").alias(target_col),
                     F.regexp_replace("value", r"\n\z", "").alias("report"))


# ---------------------------------------------------------------------------
# Raw hits
# ---------------------------------------------------------------------------

# Fields kept from each record, in order, and the tag naming the target per kind.
RAW_HIT_FIELDS = ["applicationNumberText", "applicationMetaData", "applicantBag", "assigneeBag",
                  "correspondenceAddressBag", "cpcClassificationBag"]
TARGET_TAGS = {"company": "Search_Target_Company", "keyword": "Search_Keyword", "cpc": "CPC_Code",
               "firm": "Search_Target_LawFirm"}
DESCRIBED_KINDS = ["keyword", "cpc"]


def _json_string(value: Column) -> Column:
    """``value`` as a JSON string, or the word null."""
    return F.coalesce(F.regexp_extract(F.to_json(F.array(value)), r"(?s)\A\[(.*)\]\z", 1), F.lit("null"))


def raw_hit_lines(hits_with_doc: DataFrame) -> DataFrame:
    """(kind, target, pos, line): the record's requested fields that it has,
    values as received, then the search tags and the position."""
    # Spark's parser writes numbers anew (1.50 as 1.5), so they travel as text:
    # strings get a mark in front, and numbers become strings with a mark behind.
    marked = F.regexp_replace("doc", rf"{STRING_BODY}|({NUMBER})", '"$2~$1"')
    fields = F.from_json(marked, ", ".join(f"`~{f}` string" for f in RAW_HIT_FIELDS))
    rows = hits_with_doc.withColumns({"fields": fields, "keys": F.json_object_keys("doc")})

    def as_received(value: Column) -> Column:
        nested = F.regexp_replace(F.regexp_replace(value, rf'(?<!\\)"({NUMBER})~"', "$1"), r'(?<!\\)"~', '"')
        return F.when(value.startswith("~"), _json_string(F.substr(value, F.lit(2)))) \
            .when(value.endswith("~"), F.rtrim(value, F.lit("~"))).otherwise(F.coalesce(nested, F.lit("null")))

    def member(name: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{name}": '), value)

    members = [F.when(F.array_contains("keys", f), member(f, as_received(F.col(f"fields.`~{f}`"))))
               for f in RAW_HIT_FIELDS]
    members += [F.when(F.col("kind") == kind, member(tag, _json_string(F.col("target"))))
                for kind, tag in TARGET_TAGS.items()]
    members.append(F.when(F.col("kind").isin(DESCRIBED_KINDS),
                          member("Search_Target_Technology", _json_string(F.col("description")))))
    members.append(member("pos", F.col("pos").cast("string")))
    return rows.select("kind", "target", "pos",
                       F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}")).alias("line"))


def write_raw_hits(lines: DataFrame, run: str) -> None:
    """Write the lines under ``run/kind=.../slug=.../`` in hit order.

    Rows are range partitioned on (kind, slug, pos): each task writes a
    contiguous run of targets, so the file count stays near the task count
    rather than tasks x targets, and a large target is still split over
    several tasks."""
    frame = lines.select(F.col("kind"), slug(F.col("kind"), F.col("target")).alias("slug"), "pos", "line")
    order = [F.col("kind"), F.col("slug"), F.col("pos")]
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frame = frame.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("pos")
    frame.write.partitionBy("kind", "slug").mode("errorifexists").text(run)


def read_raw_hits(spark: SparkSession, run_dir: str) -> DataFrame:
    df = spark.read.schema("value string, kind string, slug string").text(run_dir)
    tag = None
    for kind, name in TARGET_TAGS.items():
        expr = F.get_json_object("value", f"$.{name}")
        tag = F.when(F.col("kind") == kind, expr) if tag is None else tag.when(F.col("kind") == kind, expr)
    return df.select("kind", tag.alias("target"), F.get_json_object("value", "$.pos").cast("int").alias("pos"),
                     F.col("value").alias("line"))
