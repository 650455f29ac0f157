"""Who owns an application: key/value listing of the party data and three
name resolvers that answer the question differently.

* primary owner (see :func:`patentlens.operators.records.owner_expr`): the
  first assignee, else the first applicant, upper-cased;
* company: the shortest party name that does not look like a law firm,
  searched in tiers of decreasing trust;
* client: the client named in a "firm / client" address line, else the
  best-scoring assignee or applicant name.

All three read the record's JSON text through
:func:`patentlens.functions.jsontext.member_scalars`, so names at any depth
and under any key are found, in document order, without a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlens.functions.jsontext import MEMBER_TOKEN, member_scalars, scalar_tokens
from patentlens.functions.text import contains_any, strip_ws, title_case
from patentlens.operators.records import MD_SCHEMA, STRICT_JSON

# Party roots listed by party_fields, as (name, location, field).
PARTY_ROOTS = [
    ("assigneeBag", "t", "assigneeBag"),
    ("applicantBag", "t", "applicantBag"),
    ("partyBag", "t", "partyBag"),
    ("correspondenceAddressBag", "t", "correspondenceAddressBag"),
    ("md.assigneeBag", "md", "assigneeBag"),
    ("md.applicantBag", "md", "applicantBag"),
    ("md.partyBag", "md", "partyBag"),
]

# Key fragments (lower case) that mark a member as a company-name candidate.
COMPANY_KEY_FRAGMENTS = ["applicant", "assignee", "entityname", "namelineonetext", "organizationname", "orgname"]
NAME_LINE_KEY = "namelineonetext"
# Upper-case fragments that mark a name as a law firm for the company resolver.
COMPANY_FIRM_MARKERS = [" LLP", " L.L.P", " L L P", " PC", " P.C.", " P C", " ESQ", " ATTORNEY", " LAW FIRM",
                        " LAW GROUP", " LAW OFFICE", " LEGAL", " ADVOCATE", " BARRISTER", " SOLICITOR"]

# Exact keys (lower case) whose string values are client-name candidates.
CLIENT_KEYS = ["applicantname", "applicantnametext", "assigneeentityname", "assigneename", "assigneenametext",
               "assigneeorganizationname", "organizationname", "organizationnamestandardized"]
# Upper-case fragments that mark a name as a law firm for the client resolver.
CLIENT_FIRM_MARKERS = ["LLP", "L.L.P", "ATTORNEY", "LAW FIRM", "LAW GROUP", "P.C.", "P.A", "COUNSEL", "IP ",
                       " ESQ"]
# Upper-case fragments that make a client name score as an organisation.
ORGANISATION_MARKERS = ["INC", "LLC", "LTD", "CORP", "UNIVERSITY", "INSTITUTE", "GMBH", "AG", "S.A.", "CO.", "PHARMA",
                        "THERAPEUTICS", "BIOSCIENCES", "TECHNOLOGIES", "BOARD OF", "TRUSTEES", "MEDICAL", "SYSTEMS"]
ORGANISATION_BONUS = 500


_EMPTY_MEMBERS = "array<struct<key:string,value:string,is_string:boolean>>"


def _key_pattern(fragments: list[str]) -> str:
    """Finds members whose key holds a fragment, or an escape that may hide one."""
    return rf'(?i)^"[^"]*?(?:{"|".join(fragments)}|\\)'


def _members(text: Column) -> Column:
    return F.coalesce(member_scalars(scalar_tokens(text)), F.array().cast(_EMPTY_MEMBERS))


def with_members(df: DataFrame, out: str, text: Column, fragments: list[str] | None = None) -> DataFrame:
    """Add the scalar members of one JSON text as column ``out``, in two
    projections so that the text is scanned once, not once per use.

    With ``fragments``, members whose key can't hold any of them may be left out."""
    tok = f"{out}__tok"
    if fragments:
        # Member by member in one scan, and only the few wanted ones are taken apart.
        members = F.filter(F.regexp_extract_all(text, F.lit(MEMBER_TOKEN), 0), lambda t: t.rlike(_key_pattern(fragments)))
        df = df.withColumn(tok, F.flatten(F.transform(members, scalar_tokens)))
        df = df.withColumn(tok, F.filter(tok, lambda t: (t["c"] != F.lit("")) & (t["v"] != F.lit(""))))
    else:
        df = df.withColumn(tok, F.filter(scalar_tokens(text),
                                         lambda t: (t["c"] != F.lit("")) & (t["v"] != F.lit(""))))
    from patentlens.functions.jsontext import unescape_tokens
    keys = unescape_tokens(F.transform(F.col(tok), lambda t: F.concat(F.lit('"'), t["k"], F.lit('"'))))
    values = unescape_tokens(F.transform(F.col(tok), lambda t: t["v"]))
    flags = F.transform(F.col(tok), lambda t: t["v"].startswith('"'))
    members = F.arrays_zip(keys.alias("key"), values.alias("value"), flags.alias("is_string"))
    return df.withColumn(out, F.coalesce(members, F.array().cast(_EMPTY_MEMBERS))).drop(tok)


# Party bags that both name resolvers read, as (member column, location, field).
SHARED_BAGS = [("members_assignee", "t", "assigneeBag"), ("members_md_assignee", "md", "assigneeBag")]


def with_party_members(records: DataFrame) -> DataFrame:
    """Add the members of the assignee bags, unless they are there already, so
    that one scan serves both resolvers."""
    out = with_md(records)
    for name, loc, field in SHARED_BAGS:
        if name not in records.columns:
            out = with_members(out, name, F.col(f"{loc}.{field}"))
    return out


def _root_text(loc: str, field: str) -> Column:
    return F.col(f"{loc}.{field}")


def with_md(records: DataFrame) -> DataFrame:
    """Ensure the parsed top level ``t`` and metadata ``md`` columns exist."""
    from patentlens.operators.records import parse_top
    out = records
    if "t" not in records.columns:
        out = out.withColumn("t", parse_top(F.col("doc")))
    if "md" not in records.columns:
        out = out.withColumn("md", F.from_json(F.col("t.applicationMetaData"), MD_SCHEMA))
    return out


def party_fields(records: DataFrame) -> DataFrame:
    """One row per scalar member below each party root, in document order.

    Columns: app_number, root, ordinal, key, value, is_string.
    """
    recs = with_md(records)
    roots = F.array(*[
        F.struct(F.lit(name).alias("root"), _members(_root_text(loc, field)).alias("members"))
        for name, loc, field in PARTY_ROOTS
    ])
    per_root = recs.select("app_number", F.explode(roots).alias("r"))
    return per_root.select(
        "app_number", F.col("r.root").alias("root"),
        F.posexplode(F.col("r.members")).alias("ordinal", "m"),
    ).select("app_number", "root", F.col("ordinal").cast("int"), "m.key", "m.value", "m.is_string")


# ---------------------------------------------------------------------------
# Company (shortest non-firm party name, in tiers)
# ---------------------------------------------------------------------------

def _company_value_ok(sv: Column) -> Column:
    return (F.length(sv) > 2) & ~contains_any(F.upper(sv), COMPANY_FIRM_MARKERS)


def _company_candidates(members: Column) -> Column:
    """Stripped candidate names, in document order."""
    keyed = F.filter(members, lambda m: m["value"].isNotNull()
                     & contains_any(F.lower(m["key"]), COMPANY_KEY_FRAGMENTS))
    stripped = F.transform(keyed, lambda m: strip_ws(m["value"]))
    return F.filter(stripped, _company_value_ok)


def _shortest(values: Column) -> Column:
    best = F.array_min(F.transform(values, lambda v, i: F.struct(F.length(v).alias("n"), i.alias("i"), v.alias("v"))))
    return best["v"]


def _may_have_key(text: Column, fragments: list[str]) -> Column:
    """False when no key of the JSON text can hold a fragment, so that it needs no scan."""
    return contains_any(F.lower(text), fragments) | F.contains(text, F.lit("\\u"))


def _first_name_line(members: Column) -> Column:
    hits = F.filter(
        F.transform(F.filter(members, lambda m: m["value"].isNotNull()
                             & (F.lower(m["key"]) == F.lit(NAME_LINE_KEY))),
                    lambda m: strip_ws(m["value"])),
        _company_value_ok)
    return F.get(hits, 0)


def resolve_company(records: DataFrame) -> DataFrame:
    """Add ``company`` (title case) and ``tier`` (1-4) to each record.

    Tier 1: candidates under assigneeBag, partyBag, md.assigneeBag and
    md.partyBag, pooled; tier 2: candidates anywhere under the metadata; the
    shortest wins, the first seen on ties.  Tier 3: the first name-line-one
    member that passes the same tests, in the metadata, then in the whole
    record.  Tier 4: ``Unknown``.  A candidate member has a key containing an
    applicant/assignee/organisation marker and a scalar value longer than two
    characters once stripped that does not look like a law firm.
    """
    recs = with_party_members(records)
    for name, loc in [("_p", "t"), ("_mp", "md")]:
        recs = with_members(recs, name, F.col(f"{loc}.partyBag"))
    recs = recs.withColumn("_t1", _shortest(F.concat(*[
        _company_candidates(F.col(c)) for c in ("members_assignee", "_p", "members_md_assignee", "_mp")])))
    # The metadata are scanned only when the party bags named nobody.
    recs = with_members(recs, "_md", F.when(
        F.col("_t1").isNull() & _may_have_key(F.col("t.applicationMetaData"), COMPANY_KEY_FRAGMENTS), F.col("t.applicationMetaData")),
        COMPANY_KEY_FRAGMENTS)
    recs = recs.withColumn("_t2", _shortest(_company_candidates(F.col("_md"))))
    recs = recs.withColumn("_t3", _first_name_line(F.col("_md")))
    # The whole record is scanned only when the metadata had no name line.
    recs = with_members(recs, "_doc", F.when(
        F.col("_t1").isNull() & F.col("_t2").isNull() & F.col("_t3").isNull() & _may_have_key(F.col("doc"), [NAME_LINE_KEY]), F.col("doc")),
        [NAME_LINE_KEY])
    recs = recs.withColumn("_t4", _first_name_line(F.col("_doc")))
    tier = (F.when(F.col("_t1").isNotNull(), 1).when(F.col("_t2").isNotNull(), 2)
            .when(F.col("_t3").isNotNull() | F.col("_t4").isNotNull(), 3).otherwise(4))
    name = F.coalesce("_t1", "_t2", "_t3", "_t4")
    return recs.withColumn("company", F.coalesce(title_case(name), F.lit("Unknown"))) \
        .withColumn("tier", tier.cast("int")).drop("_p", "_mp", "_md", "_doc", "_t1", "_t2", "_t3", "_t4")


# ---------------------------------------------------------------------------
# Client ("firm / client" line, else best-scoring assignee or applicant)
# ---------------------------------------------------------------------------

def looks_like_firm_for_client(name: Column) -> Column:
    up = F.upper(name)
    return contains_any(up, CLIENT_FIRM_MARKERS)


def _client_candidates(members: Column) -> Column:
    def ok_key(m):
        key = F.lower(m["key"])
        return key.isin(CLIENT_KEYS) | ((key == F.lit("namelineonetext")) & ~m["value"].rlike("[,;]"))

    picked = F.filter(members, lambda m: m["is_string"] & m["value"].isNotNull() & ok_key(m))
    stripped = F.transform(picked, lambda m: strip_ws(m["value"]))
    return F.filter(stripped, lambda v: (F.length(v) > 2) & ~looks_like_firm_for_client(v))


def with_client_parties(records: DataFrame) -> DataFrame:
    """Add the parts of ``doc`` that :func:`resolve_client` reads as ``t`` and
    ``md``, so that it can do without the document."""
    top = F.from_json("doc", "applicationMetaData string, assigneeBag string, applicantBag string, correspondenceAddressBag string", STRICT_JSON)
    out = records.withColumn("_top", top)
    return out.withColumn("md", F.from_json("_top.applicationMetaData", "assigneeBag string, applicantBag string")) \
        .withColumn("t", F.struct("_top.assigneeBag", "_top.applicantBag", "_top.correspondenceAddressBag")).drop("_top")


def resolve_client(records: DataFrame) -> DataFrame:
    """Add ``client`` (title case) and ``step`` to each record.

    Step 1: the first correspondence entry's line one holds a ``/``: the text
    after the last one, stripped, if longer than two characters and not a law
    firm.  Step 2: among assignee and applicant names (top level and in the
    metadata) the highest score wins, then the smallest text; the score is
    the length plus a bonus for organisation words.  Step 3: ``Unknown``.
    """
    recs = with_party_members(records)
    first_line = F.from_json(
        F.get(F.from_json(F.col("t.correspondenceAddressBag"), "array<string>"), 0),
        "nameLineOneText string")["nameLineOneText"]
    tail = strip_ws(F.substring_index(first_line, "/", -1))
    step1 = F.when(F.contains(first_line, F.lit("/")) & (F.length(tail) > 2) & ~looks_like_firm_for_client(tail), tail)
    for name, loc in [("_b", "t"), ("_mb", "md")]:
        recs = with_members(recs, name, F.col(f"{loc}.applicantBag"))
    recs = recs.withColumn("_s1", step1)
    cands = F.concat(*[_client_candidates(F.col(c)) for c in ("members_assignee", "_b", "members_md_assignee", "_mb")])
    scored = F.transform(cands, lambda v: F.struct(
        (-(F.length(v) + F.when(contains_any(F.upper(v), ORGANISATION_MARKERS), F.lit(ORGANISATION_BONUS))
           .otherwise(F.lit(0)))).alias("neg_score"), v.alias("v")))
    recs = recs.withColumn("_s2", F.when(F.col("_s1").isNull(), F.array_min(scored)["v"]))
    step = F.when(F.col("_s1").isNotNull(), 1).when(F.col("_s2").isNotNull(), 2).otherwise(3)
    return recs.withColumn("client", F.coalesce(title_case(F.coalesce("_s1", "_s2")), F.lit("Unknown"))) \
        .withColumn("step", step.cast("int")).drop("_b", "_mb", "_s1", "_s2")
