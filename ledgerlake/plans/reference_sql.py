"""Reference SQL (DuckDB dialect) for the queries in :mod:`ledgerlake.plans.queries`.

Each constant states independently, over the raw tables registered as views
under their own names, what one query returns.  The tests run both and
compare.  Ids are restated with ``row_number()``; the Spark jobs compute them
without a per-dataset window.
"""

from __future__ import annotations

# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
_NUMERIC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = r"'^\s+|\s+$', '', 'g'"


def _whole(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, {_TRIM})"
    return (f"(CASE WHEN regexp_full_match({trimmed}, '{_NUMERIC}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({trimmed} AS DECIMAL(38,18))) AS BIGINT) END)")


def _route(expr: str, codes: dict) -> str:
    whens = " ".join(f"WHEN {expr} = '{code}' THEN '{stmt}'" for code, stmt in codes.items())
    return f"(CASE {whens} END)"


_DEFAULT_CODES = {"BS": "bs", "CF": "cf", "IC": "ic"}
_INCOME_CODES = {"BS": "bs", "CF": "cf", "IC": "ic", "IS": "ic"}

_FILINGS = f"""
ticker_first AS (
  SELECT cik, upper(split_part(regexp_replace(symbol, {_TRIM}), ' ', 1)) AS symbol, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY cik ORDER BY line_no) AS rn FROM tickers WHERE cik IS NOT NULL)
  WHERE rn = 1
),
sub_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, adsh ORDER BY line_no) AS rn FROM submissions)
  WHERE rn = 1
),
sub_parsed AS (
  SELECT s.*,
    CASE WHEN regexp_full_match(substr(s.period, 1, 8), '[0-9]{{8}}')
         THEN CAST(try_strptime(substr(s.period, 1, 8), '%Y%m%d') AS DATE) END AS startdate,
    upper(regexp_replace(s.fp, '\\s', '', 'g')) AS code,
    t.symbol AS ticker, t.cik IS NOT NULL AS listed
  FROM sub_first s LEFT JOIN ticker_first t ON s.cik = t.cik
),
classified AS (
  SELECT dataset, adsh, cik, startdate,
    CAST(startdate + to_months(CASE WHEN code IN ('FY', 'CY') THEN 12 WHEN code IN ('H1', 'H2') THEN 6
                                    WHEN code IN ('T1', 'T2', 'T3') THEN 4 ELSE 3 END) - INTERVAL 1 DAY AS DATE) AS enddate,
    coalesce(TRY_CAST({_whole('fy')} AS INTEGER), 0) AS secyear,
    code AS secquarter, ticker AS symbol, name, countryma AS country, cityma AS city, filed,
    CASE WHEN startdate IS NULL THEN 'period'
         WHEN code IS NULL OR code NOT IN ('FY','CY','H1','H2','T1','T2','T3','Q1','Q2','Q3','Q4') THEN 'fiscal_period'
         WHEN NOT listed THEN 'ticker' END AS reason
  FROM sub_parsed
),
headers AS (SELECT * FROM classified WHERE reason IS NULL)"""

_FACTS = f"""
facts_clean AS (
  SELECT line_no, dataset, adsh, tag, uom, {_whole('value')} AS value_long FROM num_facts
),
labels AS (
  SELECT dataset, tag, CASE WHEN count(doc) > 0 THEN string_agg(doc, chr(10) ORDER BY line_no) END AS label
  FROM tag_docs GROUP BY dataset, tag
),
pres_first AS (
  SELECT dataset, adsh, tag, line_count, regexp_replace(stmt, {_TRIM}) AS stmt_code, replace(plabel, '"', '''') AS info
  FROM (SELECT *, row_number() OVER (PARTITION BY dataset, adsh, tag ORDER BY line_no) AS rn,
               count(*) OVER (PARTITION BY dataset, adsh, tag) AS line_count FROM presentations)
  WHERE rn = 1
)"""


def _items(codes: dict) -> str:
    return f"""
items AS (
  SELECT f.line_no, f.dataset, f.adsh, {_route('p.stmt_code', codes)} AS statement, f.tag AS concept, p.info,
         l.label, f.uom AS unit, f.value_long AS value
  FROM facts_clean f
  JOIN headers h ON h.dataset = f.dataset AND h.adsh = f.adsh
  JOIN pres_first p ON p.dataset = f.dataset AND p.adsh = f.adsh AND p.tag = f.tag
  LEFT JOIN labels l ON l.dataset = f.dataset AND l.tag = f.tag
  WHERE f.value_long IS NOT NULL AND p.line_count = 1 AND {_route('p.stmt_code', codes)} IS NOT NULL
)"""


_BASE = "WITH" + _FILINGS + "," + _FACTS + "," + _items(_DEFAULT_CODES)

_TABLES = _BASE + """,
main AS (
  SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY adsh) AS main_id, adsh, city, country, enddate,
         name, secquarter, startdate, symbol, secyear FROM headers
),
facts AS (
  SELECT i.dataset, i.statement,
         row_number() OVER (PARTITION BY i.dataset, i.statement ORDER BY i.adsh, i.line_no) AS item_id,
         m.main_id, i.adsh, i.concept, i.info, i.label, i.unit, CAST(i.value AS DOUBLE) AS value
  FROM items i JOIN main m ON m.dataset = i.dataset AND m.adsh = i.adsh
)"""

FIRST_TICKER = "WITH" + _FILINGS + "\nSELECT cik, symbol, line_no FROM ticker_first"

FILING_HEADERS = ("WITH" + _FILINGS + "\nSELECT dataset, adsh, cik, startdate, enddate, secyear, secquarter, symbol, "
                  "name, country, city FROM headers")

REJECTED_FILINGS = "WITH" + _FILINGS + "\nSELECT dataset, adsh, cik, reason FROM classified WHERE reason IS NOT NULL"

CLEAN_FACT_VALUES = ("WITH" + _FACTS + "\nSELECT line_no, dataset, adsh, tag, uom, value_long FROM facts_clean "
                     "WHERE value_long IS NOT NULL")

TAG_LABELS = "WITH" + _FACTS + "\nSELECT dataset, tag, label FROM labels"

UNIQUE_PRESENTATIONS = ("WITH" + _FACTS + "\nSELECT dataset, adsh, tag, stmt_code, info FROM pres_first "
                        "WHERE line_count = 1")

AMBIGUOUS_PRESENTATIONS = f"""
SELECT dataset, adsh, tag, count(*) AS line_count,
       coalesce(list_sort(list_distinct(list(regexp_replace(stmt, {_TRIM})) FILTER (WHERE stmt IS NOT NULL))),
                []::VARCHAR[]) AS statements
FROM presentations GROUP BY dataset, adsh, tag HAVING count(*) >= 2"""

LINE_ITEMS = _BASE + "\nSELECT line_no, dataset, adsh, statement, concept, info, label, unit, value FROM items"

LINE_ITEMS_INCOME_PRESET = ("WITH" + _FILINGS + "," + _FACTS + "," + _items(_INCOME_CODES) +
                            "\nSELECT line_no, dataset, adsh, statement, concept, info, label, unit, value FROM items")

LINE_ITEMS_PER_STATEMENT = "WITH" + _FILINGS + "," + _FACTS + f""",
placed AS (
  SELECT dataset, adsh, tag, statement, info FROM (
    SELECT dataset, adsh, tag, {_route(f"regexp_replace(stmt, {_TRIM})", _DEFAULT_CODES)} AS statement,
           replace(plabel, '"', '''') AS info,
           row_number() OVER (PARTITION BY dataset, adsh, tag,
                              {_route(f"regexp_replace(stmt, {_TRIM})", _DEFAULT_CODES)} ORDER BY line_no) AS rn
    FROM presentations)
  WHERE statement IS NOT NULL AND rn = 1
)
SELECT f.line_no, f.dataset, f.adsh, p.statement, f.tag AS concept, p.info, l.label, f.uom AS unit,
       f.value_long AS value
FROM facts_clean f
JOIN headers h ON h.dataset = f.dataset AND h.adsh = f.adsh
JOIN placed p ON p.dataset = f.dataset AND p.adsh = f.adsh AND p.tag = f.tag
LEFT JOIN labels l ON l.dataset = f.dataset AND l.tag = f.tag
WHERE f.value_long IS NOT NULL"""

DROPPED_FACTS = "WITH" + _FILINGS + "," + _FACTS + f"""
SELECT * FROM (
  SELECT n.line_no, n.dataset, n.adsh, n.tag,
    CASE WHEN h.adsh IS NULL THEN 'filing'
         WHEN {_whole('n.value')} IS NULL THEN 'value'
         WHEN coalesce(p.line_count, 0) <> 1 THEN 'presentation'
         WHEN {_route('p.stmt_code', _DEFAULT_CODES)} IS NULL THEN 'statement' END AS reason
  FROM num_facts n
  LEFT JOIN headers h ON h.dataset = n.dataset AND h.adsh = n.adsh
  LEFT JOIN pres_first p ON p.dataset = n.dataset AND p.adsh = n.adsh AND p.tag = n.tag)
WHERE reason IS NOT NULL"""

DATASET_SUMMARY = _BASE + """
SELECT s.dataset, s.lines_read, c.filings_read, c.written, c.rejected_period, c.rejected_fiscal_period,
       c.rejected_ticker, coalesce(i.items, 0) AS items
FROM (SELECT dataset, count(*) AS lines_read FROM submissions GROUP BY dataset) s
JOIN (SELECT dataset, count(*) AS filings_read, count(*) FILTER (WHERE reason IS NULL) AS written,
             count(*) FILTER (WHERE reason = 'period') AS rejected_period,
             count(*) FILTER (WHERE reason = 'fiscal_period') AS rejected_fiscal_period,
             count(*) FILTER (WHERE reason = 'ticker') AS rejected_ticker
      FROM classified GROUP BY dataset) c ON c.dataset = s.dataset
LEFT JOIN (SELECT dataset, count(*) AS items FROM items GROUP BY dataset) i ON i.dataset = s.dataset"""

CHECK_SYMBOL_LENGTH = "WITH" + _FILINGS + """
SELECT dataset, adsh, symbol, CAST(length(symbol) AS INTEGER) AS symbol_length FROM headers
WHERE symbol IS NOT NULL AND (length(symbol) < 1 OR length(symbol) > 19)"""

CHECK_UNIQUE_SUBMISSIONS = """
SELECT dataset || '|' || adsh AS key_value, count(*) AS dup_count FROM submissions
GROUP BY dataset, adsh HAVING count(*) > 1"""

SUM_BY_CONCEPT = _BASE + """
SELECT dataset, statement, concept, CAST(sum(value) AS DOUBLE) AS total_value, count(*) AS item_count
FROM items GROUP BY dataset, statement, concept"""

CHECK_PRIMARY_KEYS = _TABLES + """,
keyed AS (
  SELECT 'main' AS table_name, dataset, main_id AS k FROM main
  UNION ALL SELECT statement, dataset, item_id FROM facts WHERE statement IN ('bs', 'cf')
),
names AS (SELECT * FROM (VALUES ('main'), ('bs'), ('cf')) t(table_name)),
datasets AS (SELECT DISTINCT dataset FROM main)
SELECT n.table_name, d.dataset,
  (SELECT count(*) FROM (SELECT k FROM keyed x WHERE x.table_name = n.table_name AND x.dataset = d.dataset
                         AND k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM keyed x WHERE x.table_name = n.table_name AND x.dataset = d.dataset AND k IS NULL) AS null_keys
FROM names n CROSS JOIN datasets d"""

CHECK_RELATIONSHIP = _TABLES + """
SELECT f.dataset, f.item_id, f.main_id FROM facts f
WHERE f.statement IN ('bs', 'cf')
  AND f.main_id NOT IN (SELECT m.main_id FROM main m WHERE m.dataset = f.dataset)"""

CHECK_RELATIONSHIP_STRICT = _TABLES + """
SELECT f.dataset, f.item_id, f.main_id FROM facts f
WHERE f.statement IN ('bs', 'cf')
  AND (f.main_id IS NULL OR NOT EXISTS (SELECT 1 FROM main m WHERE m.dataset = f.dataset AND m.main_id = f.main_id))"""

DENORMALIZED_FACTS = _TABLES + """
SELECT f.dataset, f.statement, f.item_id, f.main_id, f.adsh, s.cik, m.symbol, m.name,
       CASE WHEN regexp_full_match(s.filed, '[0-9]{8}') THEN CAST(try_strptime(s.filed, '%Y%m%d') AS DATE) END AS filed,
       m.secyear, m.secquarter, f.concept, f.unit, f.value
FROM facts f JOIN main m ON m.dataset = f.dataset AND m.main_id = f.main_id
LEFT JOIN sub_first s ON s.dataset = f.dataset AND s.adsh = f.adsh"""

_RESOLVED = _BASE + """,
req AS (
  SELECT request_id, company, fiscal_year, quarter,
    CASE WHEN lower(trim(statement_type)) IN ('bs', 'cf', 'ic') THEN lower(trim(statement_type))
         WHEN statement_type = 'Balance Sheet' THEN 'bs' WHEN statement_type = 'Cash Flow' THEN 'cf' END AS kind,
    CAST(fiscal_year AS VARCHAR) || 'q' || CAST(quarter AS VARCHAR) AS dataset
  FROM report_requests
),
req_valid AS (
  SELECT *, coalesce(fiscal_year BETWEEN 2009 AND 2024 AND quarter BETWEEN 1 AND 4 AND company IS NOT NULL
                     AND kind IS NOT NULL, false) AS valid FROM req
),
matched AS (
  SELECT r.request_id, count(h.adsh) AS filings, min(h.adsh) AS adsh
  FROM req_valid r LEFT JOIN headers h ON h.dataset = r.dataset AND h.name LIKE '%' || r.company || '%'
  WHERE r.valid GROUP BY r.request_id
),
resolved AS (SELECT r.request_id, r.valid, r.kind, r.dataset, m.filings, m.adsh
             FROM req_valid r LEFT JOIN matched m ON m.request_id = r.request_id)"""

ANSWER_REPORT_REQUESTS = _RESOLVED + """,
totals AS (SELECT dataset, adsh, statement, concept, CAST(sum(value) AS DOUBLE) AS total_value FROM items
           GROUP BY dataset, adsh, statement, concept)
SELECT request_id, 'invalid' AS status, CAST(NULL AS VARCHAR) AS concept, CAST(NULL AS DOUBLE) AS total_value
FROM resolved WHERE NOT valid
UNION ALL SELECT request_id, 'no_match', NULL, NULL FROM resolved WHERE valid AND filings = 0
UNION ALL SELECT request_id, 'ambiguous', NULL, NULL FROM resolved WHERE valid AND filings > 1
UNION ALL
SELECT r.request_id, CASE WHEN t.concept IS NULL THEN 'empty' ELSE 'ok' END, t.concept, t.total_value
FROM resolved r LEFT JOIN totals t ON t.dataset = r.dataset AND t.adsh = r.adsh AND t.statement = r.kind
WHERE r.valid AND r.filings = 1"""

# Every request is compared with every name.
SUGGEST_COMPANIES = _RESOLVED + r""",
asked AS (
  SELECT r.request_id, lower(q.company) AS text FROM resolved r JOIN report_requests q USING (request_id)
  WHERE r.valid AND r.filings = 0
),
named AS (SELECT name, lower(name) AS text, min(dataset) AS first_dataset, max(dataset) AS last_dataset
          FROM headers WHERE name IS NOT NULL GROUP BY name),
asked_pieces AS (
  SELECT request_id, list_distinct(list_transform(range(1, len(t) - 1), lambda i: t[i:i + 2])) AS pieces
  FROM (SELECT request_id, trim(regexp_replace(text, '\s+', ' ', 'g')) AS t FROM asked)
),
named_pieces AS (
  SELECT name, first_dataset, last_dataset, list_distinct(list_transform(range(1, len(t) - 1), lambda i: t[i:i + 2])) AS held
  FROM (SELECT *, trim(regexp_replace(text, '\s+', ' ', 'g')) AS t FROM named)
),
compared AS (
  SELECT *, len(list_intersect(pieces, held)) AS shared FROM asked_pieces, named_pieces WHERE len(pieces) > 0
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY shared DESC, len(held), name) AS INTEGER) AS rank,
       name, shared / len(pieces) AS similarity, first_dataset, last_dataset
FROM compared WHERE shared > 0 QUALIFY rank <= 5"""

MIXED_UNIT_CONCEPTS = _BASE + """
SELECT dataset, statement, concept, list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL))) AS units,
       count(*) FILTER (WHERE unit IS NULL) AS null_units, count(*) AS item_count
FROM items GROUP BY dataset, statement, concept
HAVING count(DISTINCT unit) + CASE WHEN count(*) FILTER (WHERE unit IS NULL) > 0 THEN 1 ELSE 0 END > 1"""

# Building blocks for parameterized queries: statement tables from raw tables.
STATEMENT_TABLES = _TABLES
CONVERSION_ITEMS = _BASE

_ITEMS_JSON = '[{"label":"VARCHAR","concept":"VARCHAR","info":"VARCHAR","unit":"VARCHAR","value":"BIGINT"}]'

_DOCUMENTS = f"""
WITH current AS (
  SELECT path, modified, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified DESC) AS rn FROM filing_docs) WHERE rn = 1
),
classified AS (
  SELECT *, CASE WHEN NOT suffix(path, '.json') THEN 'name'
                 WHEN NOT coalesce(json_valid(content) AND regexp_matches(content, '^\\s*\\{{'), false) THEN 'parse'
            END AS reason
  FROM current
),
documents AS (
  SELECT string_split(path, '/')[-2] AS dataset,
         regexp_replace(string_split(path, '/')[-1], '\\.json$', '') AS adsh,
         json_extract_string(content, '$.startDate') AS startdate,
         json_extract_string(content, '$.endDate') AS enddate,
         TRY_CAST(json_extract(content, '$.year') AS INTEGER) AS year,
         json_extract_string(content, '$.quarter') AS quarter,
         json_extract_string(content, '$.symbol') AS symbol,
         json_extract_string(content, '$.name') AS name,
         json_extract_string(content, '$.country') AS country,
         json_extract_string(content, '$.city') AS city,
         from_json(json_extract(content, '$.data.bs'), '{_ITEMS_JSON}') AS bs,
         from_json(json_extract(content, '$.data.cf'), '{_ITEMS_JSON}') AS cf,
         from_json(json_extract(content, '$.data.ic'), '{_ITEMS_JSON}') AS ic
  FROM classified WHERE reason IS NULL
),
landing AS (
  SELECT dataset, adsh, row_number() OVER (PARTITION BY dataset ORDER BY adsh) AS id, city, country, bs, cf, ic,
         CASE WHEN regexp_full_match(enddate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(enddate AS DATE) END AS enddate,
         name, quarter AS secquarter,
         CASE WHEN regexp_full_match(startdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(startdate AS DATE) END AS startdate,
         symbol, year AS secyear
  FROM documents
)"""


def _flatten_sql(statement: str) -> str:
    return _DOCUMENTS + f""",
exploded AS (
  SELECT dataset, id AS main_id, adsh, unnest({statement}) AS item, generate_subscripts({statement}, 1) AS pos
  FROM landing WHERE {statement} IS NOT NULL AND len({statement}) > 0
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY main_id, pos) AS {statement}_id, main_id, adsh,
       item.concept AS concept, item.info AS info, item.label AS label, item.unit AS unit,
       CAST(item.value AS DOUBLE) AS value
FROM exploded"""


READ_JSON_DOCUMENTS = _DOCUMENTS + """
SELECT dataset, adsh, startdate, enddate, year, quarter, symbol, name, country, city, bs, cf, ic FROM documents"""

QUARANTINE_DOCUMENTS = (_DOCUMENTS + "\nSELECT path, CAST(modified AS TIMESTAMP) AS modified, reason FROM classified "
                        "WHERE reason IS NOT NULL")

LOAD_LANDING_TABLE = _DOCUMENTS + """
SELECT dataset, adsh, id, city, country, bs, cf, ic, enddate, name, secquarter, startdate, symbol, secyear
FROM landing"""

MAIN_TABLE = _DOCUMENTS + """
SELECT dataset, id AS main_id, adsh, city, country, enddate, name, secquarter, startdate, symbol, secyear
FROM landing"""

FLATTEN_BALANCE_SHEET = _flatten_sql("bs")
FLATTEN_CASH_FLOW = _flatten_sql("cf")
FLATTEN_INCOME = _flatten_sql("ic")

CHECK_NOT_NULL_CITY = _DOCUMENTS + "\nSELECT dataset, id AS main_id, adsh FROM landing WHERE city IS NULL"

CHECK_VALID_ENDDATE = _DOCUMENTS + "\nSELECT dataset, id AS main_id, adsh FROM landing WHERE enddate IS NULL"
