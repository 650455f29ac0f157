"""Parsing received records.

Each record is parsed once with ``from_json``.  Every top-level field is read
as a string, so a field of any JSON type converts without failing (objects
and arrays come back as their JSON text) and the parser's corrupt-record
column is set only when the document is not a JSON object at all: truncated
text, the literal ``null``, or an array.  Nested parts are parsed again only
where they are needed, which keeps the work per record proportional to the
fields used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.functions.dates import parse_feed_date
from patentlens.functions.jsontext import json_array_elements
from patentlens.functions.status import category

WRAPPER = "patentFileWrapperDataBag"

_TOP_FIELDS = [
    "applicationNumberText", "applicationMetaData", "applicantBag", "assigneeBag", "partyBag",
    "correspondenceAddressBag", "cpcClassificationBag", "patentDocumentNumber", "inventionTitle",
    "publicationDate", "patent_number", "patent_title", "patent_date", "cpcs",
]
_MD_FIELDS = [
    "patentNumber", "inventionTitle", "applicationStatusDescriptionText", "filingDate",
    "earliestPublicationDate", "applicantBag", "assigneeBag", "partyBag",
]
TOP_SCHEMA = ", ".join(f"{f} string" for f in _TOP_FIELDS) + ", _corrupt_record string"
MD_SCHEMA = ", ".join(f"{f} string" for f in _MD_FIELDS)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", **STRICT_JSON}


def parse_top(doc: Column) -> Column:
    return F.from_json(doc, TOP_SCHEMA, _PARSE_OPTIONS)


def is_json_object(top: Column, doc: Column) -> Column:
    """Whether ``doc``, parsed as ``top``, is one JSON object and nothing else.

    The object parser stops at the closing brace, so the text is also read as
    the only element of an array, where anything after the brace is an error.
    """
    alone = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<string>", STRICT_JSON)
    return top.isNotNull() & top["_corrupt_record"].isNull() & doc.rlike(r"^\s*\{") \
        & F.coalesce((F.size(alone) == 1) & alone[0].startswith("{"), F.lit(False))


def with_pages(app_records: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Records tagged with their page's kind, target, envelope and dataset.

    Pages are few (about one per hundred records) and are joined on their
    unique id; Spark broadcasts them when they are small enough.
    """
    pages = search_pages.select(
        "page_id", "kind", F.col("target").alias("page_target"), "page_no", "envelope",
        "dataset", "status_code", "fetched_at",
    )
    return app_records.join(pages, "page_id", "left")


def parsed_records(app_records: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Every record with its page columns, the parsed top level ``t`` and ``valid``."""
    recs = with_pages(app_records, search_pages)
    recs = recs.withColumn("t", parse_top(F.col("doc")))
    return recs.withColumn("valid", F.coalesce(is_json_object(F.col("t"), F.col("doc")), F.lit(False)))


def _codes_from_bag(bag: Column, field: str) -> Column:
    elems = json_array_elements(bag)
    codes = F.transform(elems, lambda e: F.from_json(e, f"{field} string")[field])
    return F.coalesce(F.filter(codes, lambda c: c.isNotNull()), F.array().cast("array<string>"))


# The members of a wrapper record that every job uses, with their usual types.
WRAPPER_SCHEMA = """applicationNumberText string,
    applicationMetaData struct<patentNumber string, inventionTitle string, applicationStatusDescriptionText string,
        filingDate string>,
    assigneeBag array<struct<assigneeNameText string>>,
    applicantBag array<struct<applicantNameText string>>,
    correspondenceAddressBag array<struct<nameLineOneText string, nameLineTwoText string>>,
    cpcClassificationBag array<struct<cpcClassificationCode string>>"""


def _bag(t: Column, name: str, fields: str) -> Column:
    """One bag of the parsed top level, its entries read one by one."""
    return F.transform(json_array_elements(t[name]), lambda e: F.from_json(e, fields)).alias(name)


def _members_read_singly(t: Column, md: Column) -> Column:
    """The members of :data:`WRAPPER_SCHEMA` from a record in which one of them
    has another type: each is read by itself, so the others keep their values."""
    metadata = F.struct(*[md[f].alias(f) for f in (
        "patentNumber", "inventionTitle", "applicationStatusDescriptionText", "filingDate")])
    return F.struct(
        t["applicationNumberText"].alias("applicationNumberText"), metadata.alias("applicationMetaData"),
        _bag(t, "assigneeBag", "assigneeNameText string"), _bag(t, "applicantBag", "applicantNameText string"),
        _bag(t, "correspondenceAddressBag", "nameLineOneText string, nameLineTwoText string"),
        _bag(t, "cpcClassificationBag", "cpcClassificationCode string"))


def owner_expr(t: Column) -> Column:
    """:func:`primary_owner` of a parsed top level."""
    return primary_owner(_bag(t, "assigneeBag", "assigneeNameText string"), _bag(t, "applicantBag", "applicantNameText string"))


def primary_owner(assignees: Column, applicants: Column) -> Column:
    """Primary owner: the first assignee's name upper-cased, else the first
    applicant's; ``UNASSIGNED`` for a nameless entry, ``Unassigned`` when
    neither bag has entries."""
    def first(bag: Column, name: str) -> Column:
        return F.coalesce(F.upper(F.get(bag, F.lit(0))[name]), F.lit("UNASSIGNED"))
    return (
        F.when(F.size(assignees) > 0, first(assignees, "assigneeNameText"))
        .when(F.size(applicants) > 0, first(applicants, "applicantNameText"))
        .otherwise(F.lit("Unassigned"))
    )


def counsel_exprs(bag: Column) -> tuple[Column, Column]:
    """(firm, notes) from the first correspondence entry.  A missing, null or
    empty bag means no counsel of record: ``Unknown / Pro Se``."""
    first = F.get(bag, F.lit(0))
    has_entry = F.coalesce(F.size(bag), F.lit(0)) > 0
    firm = F.when(has_entry, F.coalesce(first["nameLineOneText"], F.lit("Unknown"))).otherwise(F.lit("Unknown / Pro Se"))
    notes = F.when(has_entry, F.coalesce(first["nameLineTwoText"], F.lit(""))).otherwise(F.lit(""))
    return firm, notes


def _present(values: Column) -> Column:
    """The non-null elements; an empty array when there is no array."""
    return F.coalesce(F.filter(values, lambda v: v.isNotNull()), F.array().cast("array<string>"))


def wrapper_records(app_records: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Valid wrapper records with the typed fields every job uses.

    Columns: record_id, page_id, pos, received_at, kind, app_number,
    patent_number, title, raw_status, filing_date, category, owner, firm,
    notes, l1 and l2 (every correspondence name line one / two), codes (the
    classification codes as written), doc.
    """
    return wrapper_fields(with_pages(app_records, search_pages))


def wrapper_fields(recs: DataFrame) -> DataFrame:
    """:func:`wrapper_records` on records that carry their page's ``kind`` and ``envelope``.

    One pass over the text reads all members and tells whether anything follows
    the object.  Only a record that this pass can't read is parsed step by step.
    """
    recs = recs.where(F.col("envelope") == WRAPPER)
    doc, t = F.col("doc"), F.col("t")
    recs = recs.withColumn("read", F.from_json(
        F.concat(F.lit('{"r": ['), doc, F.lit("]}")), f"r array<struct<{WRAPPER_SCHEMA}>>, _corrupt_record string", _PARSE_OPTIONS))
    usual = F.col("read._corrupt_record").isNull() & (F.size("read.r") == 1) & F.col("read.r")[0].isNotNull() & doc.rlike(r"^\s*\{")
    recs = recs.withColumn("usual", F.coalesce(usual, F.lit(False)))
    recs = recs.withColumn("t", F.when(~F.col("usual"), parse_top(doc)))
    recs = recs.withColumn("md", F.from_json(t["applicationMetaData"], MD_SCHEMA))
    singly = F.array(_members_read_singly(t, F.col("md"))).cast(f"array<struct<{WRAPPER_SCHEMA}>>")
    # Exploding drops bad records; a filter would move below the parsing and repeat it.
    recs = recs.select("record_id", "page_id", "pos", "received_at", "kind", "doc", F.explode(
        F.when(F.col("usual"), F.col("read.r")).when(is_json_object(t, doc), singly)).alias("r"))
    r = F.col("r")
    md, lines = r["applicationMetaData"], r["correspondenceAddressBag"]
    firm, notes = counsel_exprs(lines)
    status = md["applicationStatusDescriptionText"]
    return recs.select(
        "record_id", "page_id", "pos", "received_at", "kind", "doc",
        r["applicationNumberText"].alias("app_number"),
        md["patentNumber"].alias("patent_number"),
        md["inventionTitle"].alias("title"),
        status.alias("raw_status"),
        parse_feed_date(md["filingDate"]).alias("filing_date"),
        category(status).alias("category"),
        primary_owner(r["assigneeBag"], r["applicantBag"]).alias("owner"),
        firm.alias("firm"),
        notes.alias("notes"),
        _present(lines["nameLineOneText"]).alias("l1"),
        _present(lines["nameLineTwoText"]).alias("l2"),
        _present(r["cpcClassificationBag"]["cpcClassificationCode"]).alias("codes"),
    )


def unwrapped_records(recs: DataFrame) -> DataFrame:
    """:func:`parsed_records` with the three envelope shapes unwrapped into one
    schema (:data:`APPLICATION_COLUMNS`) and a ``reason``, which is null unless
    the document is not a JSON object."""
    t = F.col("t")
    env = F.col("envelope")
    is_wrapper, is_results, is_patents = env == WRAPPER, env == "results", env == "patents"
    recs = recs.withColumn("md", F.from_json(t["applicationMetaData"], MD_SCHEMA))
    md = F.col("md")
    empty = F.array().cast("array<string>")
    return recs.select(
        "record_id", "page_id", "received_at", "envelope", "dataset",
        t["applicationNumberText"].alias("app_number"),
        F.when(is_wrapper, md["patentNumber"]).when(is_results, t["patentDocumentNumber"])
        .when(is_patents, t["patent_number"]).alias("patent_number"),
        F.when(is_wrapper, md["inventionTitle"]).when(is_results, t["inventionTitle"])
        .when(is_patents, t["patent_title"]).alias("title"),
        F.when(is_wrapper, md["applicationStatusDescriptionText"]).alias("raw_status"),
        F.when(is_wrapper, parse_feed_date(md["filingDate"])).alias("filing_date"),
        parse_feed_date(
            F.when(is_wrapper, md["earliestPublicationDate"]).when(is_results, t["publicationDate"])
            .when(is_patents, t["patent_date"])
        ).alias("publication_date"),
        F.when(is_wrapper, _codes_from_bag(t["cpcClassificationBag"], "cpcClassificationCode"))
        .when(is_patents, F.filter(_codes_from_bag(t["cpcs"], "cpc_subgroup_id"), lambda c: c != F.lit("")))
        .otherwise(empty).alias("cpc_codes"),
        "doc",
        F.when(F.col("doc").isNull(), F.lit("missing document"))
        .when(~F.col("valid"), F.lit("not a JSON object")).alias("reason"),
    )


APPLICATION_COLUMNS = ["record_id", "page_id", "received_at", "envelope", "dataset", "app_number", "patent_number",
                       "title", "raw_status", "filing_date", "publication_date", "cpc_codes", "doc"]
QUARANTINE_COLUMNS = ["record_id", "page_id", "received_at", "reason", "doc"]


def ingest(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applications, quarantine) of :func:`parsed_records`: a record that is
    not a JSON object goes to the quarantine with its id and a reason."""
    rows = unwrapped_records(recs)
    return (rows.where(F.col("reason").isNull()).select(*APPLICATION_COLUMNS),
            rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))
