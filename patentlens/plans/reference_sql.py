"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over views named like the feed tables
(``app_records``, ``search_pages``, ``watch_targets``, ``tech_terms``).  The
SQL is written independently of the Spark code, from the same rules, and
the tests compare the two.  It is a specification, not an execution path:
it pairs every target with every record, which only suits small test
feeds.
"""

# Lifecycle category (short label) of a status column.
_CATEGORY = """CASE
    WHEN upper({s}) LIKE '%PROVISIONAL%' THEN 'Provisional'
    WHEN upper({s}) LIKE '%PCT%' OR upper({s}) LIKE '%INTERNATIONAL%' THEN 'PCT (Intl)'
    WHEN upper({s}) LIKE '%PATENTED%' OR upper({s}) LIKE '%ISSUED%' OR upper({s}) LIKE '%ALLOW%' THEN 'Granted'
    WHEN upper({s}) LIKE '%ABANDON%' THEN 'Abandoned'
    ELSE 'Pending' END"""

_LONG = """CASE {c}
    WHEN 'Provisional' THEN 'Provisional (Placeholder)' WHEN 'PCT (Intl)' THEN 'PCT (Intl. Placeholder)'
    WHEN 'Granted' THEN 'Enforceable (Granted)' WHEN 'Abandoned' THEN 'Abandoned (Wastage)'
    ELSE 'Pipeline (Active/Pending)' END"""


def _norm(x: str) -> str:
    return f"(' ' || regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g') || ' ')"


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?') "
            f"THEN try_strptime(substr({x}, 1, 10), '%Y-%m-%d')::DATE END")


def _firm_tokens(x: str) -> str:
    """Partner-name tokens of a firm name: noise words removed twice (a
    match consumes the separator the next one needs), &,. to spaces, split
    on white space, empty pieces and 'and'/'the' dropped."""
    noise = ("'(?i)(^|[^\\p{L}\\p{N}_])(LLP|LLC|P\\.C\\.|PC|PLLC|INC\\.|LAW|FIRM|GROUP)"
             "($|[^\\p{L}\\p{N}_])'")
    stripped = f"regexp_replace(regexp_replace({x}, {noise}, '\\1 \\3', 'g'), {noise}, '\\1 \\3', 'g')"
    return (f"list_filter(string_split_regex(trim(translate({stripped}, '&,.', '   ')), '\\s+'), "
            "lambda x: x <> '' AND lower(x) NOT IN ('and', 'the'))")


TARGETS_CTE = """
wt AS (
    SELECT *, regexp_replace(target, '^\\s+|\\s+$', '', 'g') AS t,
           regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS d
    FROM watch_targets WHERE target IS NOT NULL
),
wt_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, t ORDER BY line_no, row_id) AS rn
    FROM wt WHERE t <> '' AND NOT starts_with(t, '#') AND list_name <> 'firm_bank'
),
targets AS (
    SELECT kind, t AS target, d AS description, list_name, line_no FROM wt_ranked WHERE rn = 1
)"""

RECORDS_CTE = f"""
recs AS (
    SELECT r.record_id, r.page_id, r.pos, r.received_at, r.doc, p.kind, p.envelope, p.dataset,
           coalesce(CASE WHEN json_valid(r.doc) THEN json_type(r.doc) END = 'OBJECT', false) AS valid
    FROM app_records r LEFT JOIN search_pages p USING (page_id)
),
wrap AS (
    SELECT record_id, received_at, kind, doc,
           json_extract_string(doc, '$.applicationNumberText') AS app_number,
           json_extract_string(doc, '$.applicationMetaData.patentNumber') AS patent_number,
           json_extract_string(doc, '$.applicationMetaData.inventionTitle') AS title,
           json_extract_string(doc, '$.applicationMetaData.applicationStatusDescriptionText') AS raw_status,
           {_date("json_extract_string(doc, '$.applicationMetaData.filingDate')")} AS filing_date,
           CASE WHEN json_type(doc, '$.assigneeBag') = 'ARRAY' AND json_array_length(doc, '$.assigneeBag') > 0
                  THEN coalesce(upper(json_extract_string(doc, '$.assigneeBag[0].assigneeNameText')), 'UNASSIGNED')
                WHEN json_type(doc, '$.applicantBag') = 'ARRAY' AND json_array_length(doc, '$.applicantBag') > 0
                  THEN coalesce(upper(json_extract_string(doc, '$.applicantBag[0].applicantNameText')), 'UNASSIGNED')
                ELSE 'Unassigned' END AS owner,
           CASE WHEN json_type(doc, '$.correspondenceAddressBag') = 'ARRAY'
                     AND json_array_length(doc, '$.correspondenceAddressBag') > 0
                  THEN coalesce(json_extract_string(doc, '$.correspondenceAddressBag[0].nameLineOneText'), 'Unknown')
                ELSE 'Unknown / Pro Se' END AS firm,
           CASE WHEN json_type(doc, '$.correspondenceAddressBag') = 'ARRAY'
                     AND json_array_length(doc, '$.correspondenceAddressBag') > 0
                  THEN coalesce(json_extract_string(doc, '$.correspondenceAddressBag[0].nameLineTwoText'), '')
                ELSE '' END AS notes
    FROM recs WHERE valid AND envelope = 'patentFileWrapperDataBag'
),
wrap_cat AS (SELECT *, {_CATEGORY.format(s="raw_status")} AS category FROM wrap),
corpus AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY app_number ORDER BY received_at DESC, record_id DESC) AS rn,
               count(*) OVER (PARTITION BY app_number) AS versions
        FROM wrap_cat WHERE app_number IS NOT NULL) WHERE rn = 1
)"""

SEARCH_CTE = f"""
firm_tokens AS (
    SELECT kind, target,
           {_firm_tokens("target")} AS tokens
    FROM targets WHERE kind = 'firm'
),
probe AS (
    SELECT c.app_number, c.record_id, c.filing_date,
           {_norm("c.title")} AS title_norm,
           (SELECT list({_norm("j.value ->> '$'")}) FROM json_tree(c.doc) j WHERE j.type = 'VARCHAR') AS any_norms,
           list_filter(CASE WHEN json_type(c.doc, '$.correspondenceAddressBag') = 'ARRAY'
                 THEN json_extract_string(c.doc, '$.correspondenceAddressBag[*].nameLineOneText') END,
                 lambda x: x IS NOT NULL) AS l1,
           list_filter(CASE WHEN json_type(c.doc, '$.correspondenceAddressBag') = 'ARRAY'
                 THEN json_extract_string(c.doc, '$.correspondenceAddressBag[*].nameLineTwoText') END,
                 lambda x: x IS NOT NULL) AS l2,
           list_transform(list_filter(CASE WHEN json_type(c.doc, '$.cpcClassificationBag') = 'ARRAY'
                 THEN json_extract_string(c.doc, '$.cpcClassificationBag[*].cpcClassificationCode') END,
                 lambda x: x IS NOT NULL), lambda x: upper(regexp_replace(x, '\\s+', '', 'g'))) AS codes
    FROM corpus c
),
tk AS (
    SELECT t.kind, t.target, t.description, {_norm("t.target")} AS tn,
           upper(regexp_replace(t.target, '\\s+', '', 'g')) AS code, f.tokens
    FROM targets t LEFT JOIN firm_tokens f ON t.kind = f.kind AND t.target = f.target
),
matched AS (
    SELECT tk.kind, tk.target, tk.description, p.app_number, p.record_id, p.filing_date
    FROM tk, probe p
    WHERE CASE tk.kind
        WHEN 'company' THEN trim(tk.tn) <> '' AND list_bool_or(list_transform(p.any_norms, lambda v: contains(v, tk.tn)))
        WHEN 'keyword' THEN trim(tk.tn) <> '' AND p.title_norm IS NOT NULL AND contains(p.title_norm, tk.tn)
        WHEN 'cpc' THEN list_contains(p.codes, tk.code)
        WHEN 'firm' THEN (trim(tk.tn) <> '' AND list_bool_or(list_transform(p.any_norms, lambda v: contains(v, tk.tn))))
            OR (len(tk.tokens) >= 2 AND (
                list_bool_and(list_transform(tk.tokens, lambda w: coalesce(list_bool_or(list_transform(p.l1,
                    lambda v: trim({_norm("w")}) <> '' AND contains({_norm("v")}, {_norm("w")}))), false)))
                OR list_bool_and(list_transform(tk.tokens, lambda w: coalesce(list_bool_or(list_transform(p.l2,
                    lambda v: trim({_norm("w")}) <> '' AND contains({_norm("v")}, {_norm("w")}))), false)))))
        END
),
hits AS (
    SELECT *, (row_number() OVER (PARTITION BY kind, target
                                  ORDER BY filing_date DESC NULLS LAST, app_number) - 1)::INTEGER AS pos
    FROM matched
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


BASE = _with(TARGETS_CTE, RECORDS_CTE)
SEARCHED = _with(TARGETS_CTE, RECORDS_CTE, SEARCH_CTE)

READ_WATCH_TARGETS_SQL = BASE + """
SELECT kind, target, description, list_name, line_no,
       CASE kind
         WHEN 'company' THEN replace(replace(lower(target), ',', ''), ' ', '_')
         WHEN 'firm' THEN replace(replace(replace(lower(target), ',', ''), '&', 'and'), ' ', '_')
         WHEN 'keyword' THEN replace(replace(lower(target), ' ', '_'), '-', '_')
         WHEN 'cpc' THEN replace(replace(lower(target), ' ', '_'), '/', '_')
       END AS slug
FROM targets"""

CURRENT_APPLICATIONS_SQL = BASE + """
SELECT app_number, record_id, received_at, raw_status, category, filing_date, owner, firm, title, versions
FROM corpus"""

CLASSIFY_STATUS_SQL = BASE + f"""
SELECT app_number, raw_status, category AS short_label, {_LONG.format(c="category")} AS long_label FROM corpus"""

OWNER_PORTFOLIO_HEALTH_SQL = BASE + """
SELECT owner, count(*) AS total, count(*) FILTER (WHERE category = 'Granted') AS granted,
       count(*) FILTER (WHERE category = 'Pending') AS pending,
       count(*) FILTER (WHERE category = 'Abandoned') AS abandoned,
       CASE WHEN count(*) FILTER (WHERE category IN ('Granted', 'Abandoned')) > 0
            THEN count(*) FILTER (WHERE category = 'Granted') * 100.0
                 / count(*) FILTER (WHERE category IN ('Granted', 'Abandoned'))
            ELSE 0.0 END AS allowance_rate,
       count(*) FILTER (WHERE filing_date > DATE '2024-12-01') AS velocity
FROM corpus GROUP BY owner"""

FIRM_PORTFOLIO_HEALTH_SQL = BASE + """
SELECT firm, count(*) AS total, count(*) FILTER (WHERE category = 'Granted') AS granted,
       count(*) FILTER (WHERE category = 'Pending') AS pending,
       count(*) FILTER (WHERE category = 'Abandoned') AS abandoned,
       CASE WHEN count(*) FILTER (WHERE category IN ('Granted', 'Abandoned')) > 0
            THEN count(*) FILTER (WHERE category = 'Granted') * 100.0
                 / count(*) FILTER (WHERE category IN ('Granted', 'Abandoned'))
            ELSE 0.0 END AS allowance_rate,
       count(*) FILTER (WHERE filing_date > DATE '2024-12-01') AS velocity,
       count(DISTINCT owner) AS owners
FROM corpus GROUP BY firm"""

SEARCH_ALL_TARGETS_SQL = SEARCHED + """
SELECT kind, target, description, pos, app_number, record_id, filing_date FROM hits"""

SEARCH_COMPANY_SQL = SEARCHED + """
SELECT target, description, pos, app_number, record_id, filing_date FROM hits WHERE kind = 'company' AND pos < 200"""
SEARCH_KEYWORD_SQL = SEARCHED + """
SELECT target, description, pos, app_number, record_id, filing_date FROM hits WHERE kind = 'keyword' AND pos < 500"""
SEARCH_CPC_SQL = SEARCHED + """
SELECT target, description, pos, app_number, record_id, filing_date FROM hits WHERE kind = 'cpc' AND pos < 50"""
SEARCH_FIRM_SQL = SEARCHED + """
SELECT target, description, pos, app_number, record_id, filing_date FROM hits WHERE kind = 'firm' AND pos < 400"""
NEWEST_PER_TARGET_SQL = SEARCHED + """
SELECT kind, target, pos, app_number, filing_date FROM hits WHERE pos < 100"""

_COMPANY_ROWS = SEARCHED + f""",
company_rows AS (
    SELECT h.target AS target_company, h.pos, coalesce(h.app_number, 'Unknown') AS app_number,
           coalesce(c.patent_number, 'None (Not Granted)') AS patent_number, h.filing_date,
           coalesce(c.raw_status, 'Unknown') AS raw_status,
           CASE WHEN h.target <> 'Unknown' AND (contains(lower(c.firm), lower(regexp_extract(h.target, '\\S+')))
                                               OR contains(lower(c.notes), lower(regexp_extract(h.target, '\\S+'))))
                THEN 'In-House Counsel / Internal' ELSE c.firm END AS law_firm,
           c.notes AS attorney_notes, coalesce(c.title, 'Unknown') AS title,
           {_LONG.format(c="c.category")} AS business_category
    FROM hits h JOIN corpus c USING (record_id) WHERE h.kind = 'company'
)"""

COMPANY_DUE_DILIGENCE_SQL = _COMPANY_ROWS + """
SELECT * FROM company_rows"""

PORTFOLIO_HEALTH_SQL = _COMPANY_ROWS + """
SELECT target_company, count(*) AS total,
       count(*) FILTER (WHERE business_category = 'Enforceable (Granted)') AS granted,
       count(*) FILTER (WHERE business_category = 'Pipeline (Active/Pending)') AS pending,
       count(*) FILTER (WHERE business_category = 'Abandoned (Wastage)') AS abandoned,
       count(*) FILTER (WHERE business_category = 'Enforceable (Granted)') * 100.0 / count(*) AS granted_pct,
       count(*) FILTER (WHERE business_category = 'Pipeline (Active/Pending)') * 100.0 / count(*) AS pending_pct,
       count(*) FILTER (WHERE business_category = 'Abandoned (Wastage)') * 100.0 / count(*) AS abandoned_pct,
       CASE WHEN count(*) FILTER (WHERE business_category IN ('Enforceable (Granted)', 'Abandoned (Wastage)')) > 0
            THEN count(*) FILTER (WHERE business_category = 'Enforceable (Granted)') * 100.0
                 / count(*) FILTER (WHERE business_category IN ('Enforceable (Granted)', 'Abandoned (Wastage)'))
            ELSE 0.0 END AS allowance_rate,
       count(*) FILTER (WHERE filing_date > DATE '2024-12-01') AS velocity
FROM company_rows GROUP BY target_company"""

COUNSEL_OF_RECORD_SQL = _COMPANY_ROWS + """,
firm_counts AS (
    SELECT target_company, law_firm, count(*) AS cases FROM company_rows GROUP BY ALL
),
note_firsts AS (
    SELECT target_company, law_firm, attorney_notes, min(pos) AS p FROM company_rows
    WHERE attorney_notes IS NOT NULL AND attorney_notes <> '' GROUP BY ALL
),
notes AS (
    SELECT target_company, law_firm, string_agg(attorney_notes, ', ' ORDER BY p) AS contacts FROM (
        SELECT *, row_number() OVER (PARTITION BY target_company, law_firm ORDER BY p) AS n FROM note_firsts
    ) WHERE n <= 2 GROUP BY ALL
)
SELECT f.target_company, f.law_firm, f.cases,
       f.cases * 100.0 / sum(f.cases) OVER (PARTITION BY f.target_company) AS pct,
       coalesce(n.contacts, '') AS contacts,
       (row_number() OVER (PARTITION BY f.target_company ORDER BY f.cases DESC, f.law_firm))::INTEGER AS rank
FROM firm_counts f LEFT JOIN notes n USING (target_company, law_firm)"""

STATUS_MIX_RAW_SQL = _COMPANY_ROWS + """
SELECT target_company, raw_status, count(*) AS count,
       (row_number() OVER (PARTITION BY target_company ORDER BY count(*) DESC, raw_status))::INTEGER AS rank
FROM company_rows GROUP BY target_company, raw_status"""

LIFECYCLE_MIX_SQL = _COMPANY_ROWS + """
SELECT target_company, business_category, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY target_company) AS pct,
       (row_number() OVER (PARTITION BY target_company ORDER BY count(*) DESC, business_category))::INTEGER AS rank
FROM company_rows GROUP BY target_company, business_category"""

FILINGS_BY_YEAR_STATUS_COMPANY_SQL = _COMPANY_ROWS + """
SELECT target_company, year(filing_date)::INTEGER AS year,
       count(*) FILTER (WHERE business_category = 'Provisional (Placeholder)') AS provisional,
       count(*) FILTER (WHERE business_category = 'PCT (Intl. Placeholder)') AS pct,
       count(*) FILTER (WHERE business_category = 'Enforceable (Granted)') AS granted,
       count(*) FILTER (WHERE business_category = 'Abandoned (Wastage)') AS abandoned,
       count(*) FILTER (WHERE business_category = 'Pipeline (Active/Pending)') AS pending
FROM company_rows WHERE filing_date IS NOT NULL GROUP BY ALL"""

COUNSEL_TIMELINE_SQL = _COMPANY_ROWS + """
SELECT target_company, law_firm, min(filing_date) AS first_filed, max(filing_date) AS last_filed,
       count(*) AS cases
FROM company_rows GROUP BY ALL"""

TOP_FIRMS_COMPANY_SQL = _COMPANY_ROWS + """
SELECT * FROM (
    SELECT target_company, (row_number() OVER (PARTITION BY target_company ORDER BY count(*) DESC, law_firm))::INTEGER
           AS rank, law_firm, count(*) AS count
    FROM company_rows GROUP BY target_company, law_firm
) WHERE rank <= 5"""

_CPC_ROWS = SEARCHED + f""",
cpc_rows AS (
    SELECT h.target AS cpc_code, h.pos, coalesce(h.description, 'Unknown') AS technology, c.owner AS company,
           CASE WHEN c.firm = 'Unknown / Pro Se' THEN c.firm ELSE upper(c.firm) END AS law_firm,
           h.filing_date, coalesce(c.raw_status, 'Unknown') AS raw_status,
           {_LONG.format(c="c.category")} AS business_category
    FROM hits h JOIN corpus c USING (record_id) WHERE h.kind = 'cpc'
)"""

CPC_LANDSCAPE_SQL = _CPC_ROWS + """
SELECT * FROM cpc_rows"""

TOP_COMPANIES_CPC_SQL = _CPC_ROWS + """
SELECT * FROM (
    SELECT cpc_code, (row_number() OVER (PARTITION BY cpc_code ORDER BY count(*) DESC, company))::INTEGER AS rank,
           company, count(*) AS count
    FROM cpc_rows WHERE upper(company) <> 'UNASSIGNED' GROUP BY cpc_code, company
) WHERE rank <= 10"""

TOP_FIRMS_CPC_SQL = _CPC_ROWS + """
SELECT * FROM (
    SELECT cpc_code, (row_number() OVER (PARTITION BY cpc_code ORDER BY count(*) DESC, law_firm))::INTEGER AS rank,
           law_firm, count(*) AS count
    FROM cpc_rows GROUP BY cpc_code, law_firm
) WHERE rank <= 10"""

FILING_TREND_SQL = _CPC_ROWS + """
SELECT cpc_code, year(filing_date)::INTEGER AS year, count(*) AS count
FROM cpc_rows WHERE filing_date IS NOT NULL GROUP BY ALL"""

FILINGS_BY_YEAR_STATUS_KEYWORD_SQL = SEARCHED + f""",
keyword_rows AS (
    SELECT h.target AS keyword, h.filing_date, {_LONG.format(c="c.category")} AS lifecycle_category
    FROM hits h JOIN corpus c USING (record_id) WHERE h.kind = 'keyword'
)
SELECT keyword, year(filing_date)::INTEGER AS year,
       count(*) FILTER (WHERE lifecycle_category = 'Provisional (Placeholder)') AS provisional,
       count(*) FILTER (WHERE lifecycle_category = 'PCT (Intl. Placeholder)') AS pct,
       count(*) FILTER (WHERE lifecycle_category = 'Enforceable (Granted)') AS granted,
       count(*) FILTER (WHERE lifecycle_category = 'Abandoned (Wastage)') AS abandoned,
       count(*) FILTER (WHERE lifecycle_category = 'Pipeline (Active/Pending)') AS pending
FROM keyword_rows WHERE filing_date IS NOT NULL GROUP BY ALL"""

# Dashboards in long form: (target, panel, ordinal, label, series, value).
DASHBOARD_COMPANY_SQL = _COMPANY_ROWS + """,
mix AS (
    SELECT target_company, business_category, count(*) AS count,
           row_number() OVER (PARTITION BY target_company ORDER BY count(*) DESC, business_category) AS rank
    FROM company_rows GROUP BY target_company, business_category
),
years AS (
    SELECT target_company, year(filing_date) AS year,
           count(*) FILTER (WHERE business_category = 'Provisional (Placeholder)') AS provisional,
           count(*) FILTER (WHERE business_category = 'PCT (Intl. Placeholder)') AS pct,
           count(*) FILTER (WHERE business_category = 'Enforceable (Granted)') AS granted,
           count(*) FILTER (WHERE business_category = 'Abandoned (Wastage)') AS abandoned,
           count(*) FILTER (WHERE business_category = 'Pipeline (Active/Pending)') AS pending
    FROM company_rows WHERE filing_date IS NOT NULL GROUP BY ALL
),
numbered_years AS (
    SELECT *, row_number() OVER (PARTITION BY target_company ORDER BY year) AS ordinal FROM years
),
firms AS (
    SELECT * FROM (
        SELECT target_company, law_firm, count(*) AS count,
               row_number() OVER (PARTITION BY target_company ORDER BY count(*) DESC, law_firm) AS rank
        FROM company_rows GROUP BY target_company, law_firm
    ) WHERE rank <= 5
)
SELECT target_company AS target, 'lifecycle' AS panel, rank::INTEGER AS ordinal, business_category AS label,
       'count' AS series, count AS value FROM mix
UNION ALL
SELECT target_company, 'year_status', ordinal::INTEGER, year::VARCHAR, series, value
FROM numbered_years UNPIVOT (value FOR series IN (provisional, pct, granted, abandoned, pending))
UNION ALL
SELECT target_company, 'top_firms', rank::INTEGER,
       CASE WHEN length(law_firm) > 30 THEN left(law_firm, 30) || '...' ELSE law_firm END, 'count', count
FROM firms"""

DASHBOARD_CPC_SQL = _CPC_ROWS + """,
owners AS (
    SELECT * FROM (
        SELECT cpc_code, company, count(*) AS count,
               row_number() OVER (PARTITION BY cpc_code ORDER BY count(*) DESC, company) AS rank
        FROM cpc_rows WHERE upper(company) <> 'UNASSIGNED' GROUP BY cpc_code, company
    ) WHERE rank <= 10
),
firms AS (
    SELECT * FROM (
        SELECT cpc_code, law_firm, count(*) AS count,
               row_number() OVER (PARTITION BY cpc_code ORDER BY count(*) DESC, law_firm) AS rank
        FROM cpc_rows GROUP BY cpc_code, law_firm
    ) WHERE rank <= 10
),
trend AS (
    SELECT cpc_code, year, count, row_number() OVER (PARTITION BY cpc_code ORDER BY year) AS ordinal FROM (
        SELECT cpc_code, year(filing_date) AS year, count(*) AS count
        FROM cpc_rows WHERE filing_date IS NOT NULL GROUP BY ALL
    )
)
SELECT cpc_code AS target, 'top_companies' AS panel, rank::INTEGER AS ordinal, company AS label,
       'count' AS series, count AS value FROM owners
UNION ALL
SELECT cpc_code, 'top_firms', rank::INTEGER, law_firm, 'count', count FROM firms
UNION ALL
SELECT cpc_code, 'trend', ordinal::INTEGER, year::VARCHAR, 'count', count FROM trend"""

HITS_FROM_PAGES_SQL = f"""
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, target, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM search_pages WHERE kind IN ('company', 'keyword', 'cpc', 'firm') AND status_code = 200
    ) WHERE rn = 1
)
SELECT k.kind, k.target, (k.page_no * 100 + r.pos)::INTEGER AS pos, r.record_id,
       json_extract_string(r.doc, '$.applicationNumberText') AS app_number,
       {_date("json_extract_string(r.doc, '$.applicationMetaData.filingDate')")} AS filing_date
FROM app_records r JOIN kept k USING (page_id)
WHERE coalesce(CASE WHEN json_valid(r.doc) THEN json_type(r.doc) END = 'OBJECT', false)"""

_TECH_POINTS_CTE = """,
words AS (
    SELECT app_number, title, lower(title) AS lt,
           regexp_extract_all(lower(title), '[\\p{L}\\p{N}]+') AS ws
    FROM corpus
),
term_points AS (
    SELECT w.app_number, t.category, t.priority,
           CASE WHEN w.title IS NULL OR w.title = 'Unknown' THEN 0
                WHEN contains(t.term, ' ') THEN CASE WHEN contains(w.lt, lower(t.term)) THEN 2 ELSE 0 END
                WHEN len(list_intersect(w.ws, list_transform(t.forms, lambda f: lower(f)))) > 0 THEN 1
                ELSE 0 END AS points
    FROM words w, tech_terms t
)"""

TECHNOLOGY_SCORES_SQL = BASE + _TECH_POINTS_CTE + """
SELECT app_number, category, priority::INTEGER AS priority, sum(points)::BIGINT AS score
FROM term_points GROUP BY ALL"""

CLASSIFY_TECHNOLOGY_SQL = TECHNOLOGY_SCORES_SQL.replace(
    "SELECT app_number, category, priority::INTEGER AS priority, sum(points)::BIGINT AS score\n"
    "FROM term_points GROUP BY ALL",
    """, scores AS (
    SELECT app_number, category, priority, sum(points)::BIGINT AS score FROM term_points GROUP BY ALL
), best AS (
    SELECT *, row_number() OVER (PARTITION BY app_number ORDER BY score DESC, priority, category) AS rn FROM scores
)
SELECT b.app_number, c.title, CASE WHEN b.score > 0 THEN b.category ELSE 'Other / General' END AS tech_area,
       CASE WHEN b.score > 0 THEN b.score ELSE 0 END::BIGINT AS best_score
FROM best b JOIN corpus c USING (app_number) WHERE b.rn = 1""")

# The publication date as written, per envelope.
_PUBLICATION_TEXT = """CASE envelope
                WHEN 'patentFileWrapperDataBag' THEN json_extract_string(doc, '$.applicationMetaData.earliestPublicationDate')
                WHEN 'results' THEN json_extract_string(doc, '$.publicationDate')
                WHEN 'patents' THEN json_extract_string(doc, '$.patent_date') END"""

# The typed applications table: every JSON-object record, three envelopes unwrapped.
_INGESTED = BASE + f""",
ingested AS (
    SELECT record_id, page_id, received_at, envelope, dataset,
           json_extract_string(doc, '$.applicationNumberText') AS app_number,
           CASE envelope WHEN 'patentFileWrapperDataBag' THEN json_extract_string(doc, '$.applicationMetaData.patentNumber')
                         WHEN 'results' THEN json_extract_string(doc, '$.patentDocumentNumber')
                         WHEN 'patents' THEN json_extract_string(doc, '$.patent_number') END AS patent_number,
           CASE envelope WHEN 'patentFileWrapperDataBag' THEN json_extract_string(doc, '$.applicationMetaData.inventionTitle')
                         WHEN 'results' THEN json_extract_string(doc, '$.inventionTitle')
                         WHEN 'patents' THEN json_extract_string(doc, '$.patent_title') END AS title,
           CASE WHEN envelope = 'patentFileWrapperDataBag'
                THEN json_extract_string(doc, '$.applicationMetaData.applicationStatusDescriptionText') END AS raw_status,
           CASE WHEN envelope = 'patentFileWrapperDataBag'
                THEN {_date("json_extract_string(doc, '$.applicationMetaData.filingDate')")} END AS filing_date,
           {_date(_PUBLICATION_TEXT)} AS publication_date,
           CASE WHEN envelope = 'patentFileWrapperDataBag' AND json_type(doc, '$.cpcClassificationBag') = 'ARRAY'
                  THEN list_filter(json_extract_string(doc, '$.cpcClassificationBag[*].cpcClassificationCode'),
                                   lambda x: x IS NOT NULL)
                WHEN envelope = 'patents' AND json_type(doc, '$.cpcs') = 'ARRAY'
                  THEN list_filter(json_extract_string(doc, '$.cpcs[*].cpc_subgroup_id'),
                                   lambda x: x IS NOT NULL AND x <> '')
                ELSE []::VARCHAR[] END AS cpc_codes,
           doc
    FROM recs WHERE valid
),
candidates AS (
    SELECT *, CASE WHEN envelope = 'patentFileWrapperDataBag'
                   THEN CASE WHEN patent_number IS NOT NULL THEN 'grants' ELSE 'publications' END
                   ELSE dataset END AS ds,
           list_transform(cpc_codes, lambda x: upper(regexp_replace(x, '\\s+', '', 'g'))) AS norms
    FROM ingested
)"""

INGEST_APPLICATIONS_SQL = _INGESTED + """
SELECT record_id, page_id, received_at, envelope, dataset, app_number, patent_number, title, raw_status,
       filing_date, publication_date, cpc_codes, doc
FROM ingested"""

# Default probe: class G06F among grants, any year, first five.
SEARCH_CPC_YEAR_SQL = _INGESTED + """,
matches AS (
    SELECT DISTINCT patent_number, app_number, title, publication_date FROM candidates
    WHERE ds = 'grants' AND coalesce(list_bool_or(list_transform(norms, lambda x: starts_with(x, 'G06F'))), false)
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY publication_date DESC NULLS LAST, patent_number ASC NULLS LAST,
                                       app_number ASC NULLS LAST, title ASC NULLS LAST)::INTEGER AS rank,
           patent_number, app_number, title, publication_date, count(*) OVER () AS match_count
    FROM matches
) WHERE rank <= 5"""

# Default probe: granted patents carrying subgroup G06F 16/00, first five.
SEARCH_CPC_SUBGROUP_SQL = _INGESTED + """,
matches AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY patent_number ORDER BY received_at DESC, record_id DESC) AS rn
        FROM candidates
        WHERE ds = 'grants' AND patent_number IS NOT NULL AND list_contains(norms, 'G06F16/00')
    ) WHERE rn = 1
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY publication_date DESC NULLS LAST, patent_number)::INTEGER AS rank,
           patent_number, title, publication_date, list_filter(cpc_codes, lambda x: x <> '') AS codes,
           count(*) OVER () AS match_count
    FROM matches
) WHERE rank <= 5"""

# Applications whose lifecycle category differs between their wrapper records.
STATUS_CHANGES_SQL = BASE + """,
seq AS (
    SELECT app_number, category, received_at, record_id,
           lag(category) OVER (PARTITION BY app_number ORDER BY received_at, record_id) AS prev
    FROM wrap_cat WHERE app_number IS NOT NULL
)
SELECT app_number,
       first(category ORDER BY received_at, record_id) AS first_category,
       first(received_at ORDER BY received_at, record_id) AS first_at,
       last(category ORDER BY received_at, record_id) AS last_category,
       last(received_at ORDER BY received_at, record_id) AS last_at,
       (count(*) FILTER (WHERE prev IS NOT NULL AND prev <> category))::BIGINT AS changes
FROM seq GROUP BY app_number HAVING count(DISTINCT category) > 1"""

COUNSEL_CHANGES_SQL = BASE + """,
seq AS (
    SELECT app_number, firm, received_at, record_id,
           lag(firm) OVER (PARTITION BY app_number ORDER BY received_at, record_id) AS prev
    FROM wrap_cat WHERE app_number IS NOT NULL
)
SELECT app_number,
       first(firm ORDER BY received_at, record_id) AS first_firm,
       first(received_at ORDER BY received_at, record_id) AS first_at,
       last(firm ORDER BY received_at, record_id) AS last_firm,
       last(received_at ORDER BY received_at, record_id) AS last_at,
       (count(*) FILTER (WHERE prev IS NOT NULL AND prev <> firm))::BIGINT AS changes
FROM seq GROUP BY app_number HAVING count(DISTINCT firm) > 1"""

# Data-quality counts per envelope.
INGEST_QUALITY_REPORT_SQL = BASE + f""",
q AS (
    SELECT envelope, valid, envelope = 'patentFileWrapperDataBag' AS wrapper,
           CASE WHEN valid THEN json_extract_string(doc, '$.applicationNumberText') END AS app_number,
           CASE WHEN valid THEN json_type(doc, '$.applicationMetaData.filingDate') END AS date_type,
           CASE WHEN valid THEN json_extract_string(doc, '$.applicationMetaData.filingDate') END AS date_text,
           CASE WHEN valid THEN json_extract_string(doc, '$.applicationMetaData.applicationStatusDescriptionText')
                END AS status
    FROM recs WHERE envelope IS NOT NULL
),
good_apps AS (
    SELECT app_number, count(*) AS n FROM q WHERE valid AND app_number IS NOT NULL GROUP BY app_number
)
SELECT envelope, count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE NOT valid))::BIGINT AS bad_json,
       (count(*) FILTER (WHERE valid AND q.app_number IS NULL))::BIGINT AS no_app_number,
       (count(*) FILTER (WHERE valid AND wrapper AND date_type = 'VARCHAR' AND date_text <> ''
                         AND {_date("date_text")} IS NULL))::BIGINT AS bad_date,
       (count(*) FILTER (WHERE valid AND wrapper AND coalesce(date_text, '') = ''))::BIGINT AS no_date,
       (count(*) FILTER (WHERE valid AND wrapper AND status IS NULL))::BIGINT AS no_status,
       (count(*) FILTER (WHERE valid AND g.n > 1))::BIGINT AS repeated
FROM q LEFT JOIN good_apps g ON q.app_number = g.app_number
GROUP BY envelope"""

# Watched companies and watched firms that share applications.
COMPANY_FIRM_OVERLAP_SQL = SEARCHED + """
SELECT c.target AS company_target, f.target AS firm_target, count(DISTINCT c.app_number) AS shared,
       max(c.filing_date) AS newest
FROM hits c JOIN hits f ON c.app_number = f.app_number
WHERE c.kind = 'company' AND f.kind = 'firm'
GROUP BY ALL"""

# Search keys of every firm list, the bank list included.
FIRM_MATCH_KEYS_SQL = f"""
WITH wt AS (
    SELECT *, regexp_replace(target, '^\\s+|\\s+$', '', 'g') AS t FROM watch_targets
    WHERE target IS NOT NULL AND kind = 'firm'
),
firsts AS (
    SELECT list_name, t AS target FROM (
        SELECT *, row_number() OVER (PARTITION BY list_name, t ORDER BY line_no, row_id) AS rn
        FROM wt WHERE t <> '' AND NOT starts_with(t, '#')
    ) WHERE rn = 1
)
SELECT list_name, target, target AS phrase, {_firm_tokens("target")} AS tokens,
       len({_firm_tokens("target")}) >= 2 AS use_tokens
FROM firsts"""

# Firm hits with their lifecycle category and technology area.
_FIRM_TECH = SEARCHED + _TECH_POINTS_CTE + """,
scores AS (
    SELECT app_number, category, priority, sum(points)::BIGINT AS score FROM term_points GROUP BY ALL
),
best AS (
    SELECT app_number, CASE WHEN score > 0 THEN category ELSE 'Other / General' END AS tech_area FROM (
        SELECT *, row_number() OVER (PARTITION BY app_number ORDER BY score DESC, priority, category) AS rn
        FROM scores) WHERE rn = 1
),
firm_rows AS (
    SELECT h.target AS target_firm, h.pos, h.filing_date, c.category AS pipeline_status, b.tech_area
    FROM hits h JOIN corpus c USING (record_id) JOIN best b ON b.app_number = c.app_number
    WHERE h.kind = 'firm'
)"""

TECH_AREA_MIX_SQL = _FIRM_TECH + """
SELECT target_firm, tech_area, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY target_firm) AS pct,
       (row_number() OVER (PARTITION BY target_firm ORDER BY count(*) DESC, tech_area))::INTEGER AS rank
FROM firm_rows GROUP BY target_firm, tech_area"""

FILINGS_BY_YEAR_STATUS_FIRM_SQL = _FIRM_TECH + """
SELECT target_firm, year(filing_date)::INTEGER AS year,
       count(*) FILTER (WHERE pipeline_status = 'Provisional') AS provisional,
       count(*) FILTER (WHERE pipeline_status = 'PCT (Intl)') AS pct,
       count(*) FILTER (WHERE pipeline_status = 'Granted') AS granted,
       count(*) FILTER (WHERE pipeline_status = 'Abandoned') AS abandoned,
       count(*) FILTER (WHERE pipeline_status = 'Pending') AS pending
FROM firm_rows WHERE filing_date IS NOT NULL GROUP BY ALL"""

# One text report per classification code: technology, top ten owners, top ten firms.
LANDSCAPE_REPORT_SQL = _CPC_ROWS + """,
owners AS (
    SELECT * FROM (
        SELECT cpc_code, row_number() OVER (PARTITION BY cpc_code ORDER BY count(*) DESC, company) AS rank,
               company AS name, count(*) AS n
        FROM cpc_rows WHERE upper(company) <> 'UNASSIGNED' GROUP BY cpc_code, company
    ) WHERE rank <= 10
),
firms AS (
    SELECT * FROM (
        SELECT cpc_code, row_number() OVER (PARTITION BY cpc_code ORDER BY count(*) DESC, law_firm) AS rank,
               law_firm AS name, count(*) AS n
        FROM cpc_rows GROUP BY cpc_code, law_firm
    ) WHERE rank <= 10
),
heads AS (
    SELECT cpc_code, first(technology ORDER BY pos) AS technology FROM cpc_rows GROUP BY cpc_code
),
owner_lines AS (
    SELECT cpc_code, string_agg(printf('  [%03d Patents] %s', n, name) || chr(10), '' ORDER BY rank) AS body
    FROM owners GROUP BY cpc_code
),
firm_lines AS (
    SELECT cpc_code, string_agg(printf('  [%03d Patents] %s', n, name) || chr(10), '' ORDER BY rank) AS body
    FROM firms GROUP BY cpc_code
)
SELECT h.cpc_code,
       'INDUSTRY LANDSCAPE REPORT: ' || upper(h.technology) || ' (' || h.cpc_code || ')' || chr(10)
       || repeat('=', 70) || chr(10) || chr(10)
       || '1. TOP 10 COMPANIES DOMINATING THIS SPACE' || chr(10) || repeat('-', 70) || chr(10)
       || coalesce(o.body, '') || chr(10)
       || '2. TOP 10 LAW FIRMS IN THIS SPACE (Your Targets!)' || chr(10) || repeat('-', 70) || chr(10)
       || coalesce(f.body, '') AS report
FROM heads h LEFT JOIN owner_lines o USING (cpc_code) LEFT JOIN firm_lines f USING (cpc_code)"""

# Received records per arrival hour and page kind.
STREAM_RECORDS_PER_HOUR_SQL = BASE + """
SELECT date_trunc('hour', received_at) AS window_start, kind, count(*) AS records,
       count(*) FILTER (WHERE NOT valid) AS bad,
       count(DISTINCT CASE WHEN valid THEN json_extract_string(doc, '$.applicationNumberText') END) AS apps
FROM recs GROUP BY ALL"""

# Every wrapper record searched on its own; a pair counts when the corpus
# record matches, and is first seen at its earliest matching record.
STREAM_NEW_HITS_SQL = _with(TARGETS_CTE, RECORDS_CTE, SEARCH_CTE.replace(
    "    FROM corpus c\n),", "    FROM wrap_cat c WHERE c.app_number IS NOT NULL\n),")) + """
SELECT m.kind, m.target, m.app_number, min(w.received_at) AS first_seen
FROM matched m JOIN wrap_cat w USING (record_id)
GROUP BY m.kind, m.target, m.app_number
HAVING bool_or(m.record_id IN (SELECT record_id FROM corpus))"""

# Query name -> reference SQL.
_EVENTS = BASE + f""",
events AS (
    SELECT app_number, json_extract_string(e, '$.eventCode') AS code, {_date("json_extract_string(e, '$.eventDate')")} AS day
    FROM (SELECT app_number, unnest(CASE WHEN json_type(doc, '$.eventDataBag') = 'ARRAY'
                                         THEN json_extract(doc, '$.eventDataBag[*]') END) AS e FROM corpus)
),
codes AS (
    SELECT app_number, upper(regexp_replace(code, '\\s+', '', 'g')) AS code
    FROM (SELECT app_number, unnest(CASE WHEN json_type(doc, '$.cpcClassificationBag') = 'ARRAY' THEN
                 json_extract_string(doc, '$.cpcClassificationBag[*].cpcClassificationCode') END) AS code FROM corpus)
),
classes AS (
    SELECT DISTINCT app_number, substr(code, 1, 3) AS cpc_class FROM codes WHERE regexp_full_match(substr(code, 1, 3), '[A-Z][0-9]{{2}}')
),
owners AS (SELECT app_number, trim({_norm("owner")}) AS compared FROM corpus)"""

COUNSEL_AT_REJECTION_SQL = _EVENTS + """,
rejections AS (SELECT DISTINCT app_number, day, code FROM events WHERE code IN ('CTNF', 'CTFR') AND day IS NOT NULL),
seen AS (
    SELECT r.app_number, r.day, r.code, arg_min(w.firm, (w.received_at, w.record_id)) AS first_firm,
           arg_max(w.firm, (w.received_at, w.record_id)) FILTER (w.received_at < r.day + INTERVAL 1 DAY) AS firm
    FROM rejections r JOIN wrap w USING (app_number) GROUP BY ALL
)
SELECT app_number, day AS rejected_on, code AS event_code, coalesce(firm, first_firm) AS firm, firm IS NOT NULL AS observed
FROM seen"""

FILING_BURSTS_SQL = _EVENTS + """,
filings AS (
    SELECT o.compared AS owner, cpc_class, filing_date FROM corpus JOIN classes USING (app_number) JOIN owners o USING (app_number)
    WHERE filing_date IS NOT NULL AND o.compared NOT IN ('', 'unassigned')
),
gaps AS (
    SELECT *, coalesce(filing_date - lag(filing_date) OVER w > 60, true)::INTEGER AS begins
    FROM filings WINDOW w AS (PARTITION BY owner, cpc_class ORDER BY filing_date)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY owner, cpc_class ORDER BY filing_date ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT owner, cpc_class, min(filing_date) AS first_filed, max(filing_date) AS last_filed, count(*) AS applications
FROM numbered GROUP BY owner, cpc_class, burst HAVING count(*) >= 3"""

_WAITS = _EVENTS + """,
waits AS (
    SELECT c.app_number, c.category, c.filing_date,
           min(e.day) FILTER (e.code = 'NOA') AS allowed_on, max(e.day) AS last_event
    FROM corpus c LEFT JOIN events e ON e.app_number = c.app_number AND e.day BETWEEN c.filing_date AND DATE '2026-12-01'
    WHERE c.category IN ('Granted', 'Abandoned', 'Pending') AND c.filing_date <= DATE '2026-12-01' GROUP BY ALL
),
days AS (
    SELECT cpc_class, app_number, allowed_on IS NOT NULL AS allowed,
           coalesce(allowed_on, CASE WHEN category = 'Pending' THEN DATE '2026-12-01' ELSE coalesce(last_event, filing_date) END)
           - filing_date AS days
    FROM waits JOIN classes USING (app_number)
),
steps AS (SELECT cpc_class, days, count(*) AS allowed FROM days WHERE allowed GROUP BY ALL),
curves AS (
    SELECT s.cpc_class, s.days::INTEGER AS days, any_value(s.allowed) AS allowed, count(*) AS at_risk
    FROM steps s JOIN days d ON d.cpc_class = s.cpc_class AND d.days >= s.days GROUP BY s.cpc_class, s.days
),
shares AS (
    SELECT cpc_class, days, at_risk, allowed,
           product(1 - allowed / at_risk) OVER (PARTITION BY cpc_class ORDER BY days ROWS UNBOUNDED PRECEDING) AS pending_share
    FROM curves
)"""

ALLOWANCE_CURVES_SQL = _WAITS + """
SELECT * FROM shares"""

REFERENCE_SQL = {
    "counsel_at_rejection": COUNSEL_AT_REJECTION_SQL,
    "filing_bursts": FILING_BURSTS_SQL,
    "allowance_curves": ALLOWANCE_CURVES_SQL,
    "filings_by_year_status_keyword": FILINGS_BY_YEAR_STATUS_KEYWORD_SQL,
    "dashboard_company": DASHBOARD_COMPANY_SQL,
    "dashboard_cpc": DASHBOARD_CPC_SQL,
    "read_watch_targets": READ_WATCH_TARGETS_SQL,
    "current_applications": CURRENT_APPLICATIONS_SQL,
    "classify_status": CLASSIFY_STATUS_SQL,
    "owner_portfolio_health": OWNER_PORTFOLIO_HEALTH_SQL,
    "firm_portfolio_health": FIRM_PORTFOLIO_HEALTH_SQL,
    "hits_from_pages": HITS_FROM_PAGES_SQL,
    "search_all_targets": SEARCH_ALL_TARGETS_SQL,
    "search_company": SEARCH_COMPANY_SQL,
    "search_keyword": SEARCH_KEYWORD_SQL,
    "search_cpc": SEARCH_CPC_SQL,
    "search_firm": SEARCH_FIRM_SQL,
    "newest_per_target": NEWEST_PER_TARGET_SQL,
    "company_due_diligence": COMPANY_DUE_DILIGENCE_SQL,
    "portfolio_health": PORTFOLIO_HEALTH_SQL,
    "counsel_of_record": COUNSEL_OF_RECORD_SQL,
    "status_mix_raw": STATUS_MIX_RAW_SQL,
    "lifecycle_mix": LIFECYCLE_MIX_SQL,
    "filings_by_year_status_company": FILINGS_BY_YEAR_STATUS_COMPANY_SQL,
    "counsel_timeline": COUNSEL_TIMELINE_SQL,
    "top_firms_company": TOP_FIRMS_COMPANY_SQL,
    "cpc_landscape": CPC_LANDSCAPE_SQL,
    "top_companies_cpc": TOP_COMPANIES_CPC_SQL,
    "top_firms_cpc": TOP_FIRMS_CPC_SQL,
    "filing_trend": FILING_TREND_SQL,
    "technology_scores": TECHNOLOGY_SCORES_SQL,
    "classify_technology": CLASSIFY_TECHNOLOGY_SQL,
    "stream_current_applications": CURRENT_APPLICATIONS_SQL,
    "ingest_applications": INGEST_APPLICATIONS_SQL,
    "search_cpc_year": SEARCH_CPC_YEAR_SQL,
    "search_cpc_subgroup": SEARCH_CPC_SUBGROUP_SQL,
    "status_changes": STATUS_CHANGES_SQL,
    "counsel_changes": COUNSEL_CHANGES_SQL,
    "ingest_quality_report": INGEST_QUALITY_REPORT_SQL,
    "company_firm_overlap": COMPANY_FIRM_OVERLAP_SQL,
    "firm_match_keys": FIRM_MATCH_KEYS_SQL,
    "tech_area_mix": TECH_AREA_MIX_SQL,
    "filings_by_year_status_firm": FILINGS_BY_YEAR_STATUS_FIRM_SQL,
    "landscape_report": LANDSCAPE_REPORT_SQL,
    "stream_records_per_hour": STREAM_RECORDS_PER_HOUR_SQL,
    "stream_new_hits": STREAM_NEW_HITS_SQL,
}
