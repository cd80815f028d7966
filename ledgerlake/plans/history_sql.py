"""DuckDB restatements of the figure-history queries, for tests."""

_STAGED = r"""
WITH staged AS (
  SELECT line_no, dataset, adsh, tag, version, coreg, uom,
         CASE WHEN regexp_full_match(ddate, '[0-9]{8}') THEN CAST(try_strptime(ddate, '%Y%m%d') AS DATE) END AS ddate,
         CASE WHEN regexp_full_match(trim(qtrs), '[+-]?[0-9]+') THEN TRY_CAST(trim(qtrs) AS INTEGER) END AS qtrs,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DECIMAL(28,4)) END AS value
  FROM num_facts
)"""

_HISTORY = _STAGED + """,
filings AS (
  SELECT dataset, adsh, arg_min(cik, line_no) AS cik, arg_min(accepted, line_no) AS accepted
  FROM submissions GROUP BY ALL
),
figures AS (
  SELECT dataset, adsh, tag, uom, ddate, qtrs, arg_min(value, line_no) AS value
  FROM staged WHERE coreg IS NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
ordered AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before
  FROM figures JOIN filings USING (dataset, adsh)
  WINDOW w AS (PARTITION BY cik, tag, uom, ddate, qtrs ORDER BY accepted, dataset, adsh)
),
history AS (
  SELECT cik, tag, uom, ddate, qtrs, arg_min(value, n) AS first_value, arg_max(value, n) AS latest_value,
         arg_max(adsh, n) AS latest_adsh, count(*) AS filings, count(*) FILTER (before <> value) AS changes
  FROM ordered GROUP BY ALL
)"""

RESTATEMENT_HISTORY = _HISTORY + "\nSELECT * FROM history"

STANDALONE_QUARTERS = _HISTORY + """,
money AS (SELECT * FROM history WHERE regexp_full_match(uom, '[A-Za-z]{3}')),
candidates AS (
  SELECT cik, tag, uom, ddate, 1 AS n, CAST(latest_value AS DECIMAL(29,4)) AS value FROM money WHERE qtrs = 1
  UNION ALL
  SELECT a.cik, a.tag, a.uom, a.ddate, a.qtrs, CAST(a.latest_value AS DECIMAL(29,4)) - b.latest_value
  FROM money a JOIN money b ON a.cik = b.cik AND a.tag = b.tag AND a.uom = b.uom AND b.qtrs = a.qtrs - 1
       AND b.ddate = last_day(a.ddate - INTERVAL 3 MONTH)
  WHERE a.qtrs BETWEEN 2 AND 4 AND a.ddate = last_day(a.ddate)
)
SELECT cik, tag, uom, ddate, arg_min(value, n) AS value, min(n) > 1 AS derived FROM candidates GROUP BY ALL"""

INDUSTRY_BENCHMARKS = _HISTORY + """,
companies AS (
  SELECT cik, sic[1:2] AS industry
  FROM (SELECT *, row_number() OVER (PARTITION BY cik ORDER BY accepted DESC, line_no DESC) AS place FROM submissions)
  WHERE place = 1 AND length(sic) >= 2
),
yearly AS (
  SELECT cik, tag, uom, qtrs, CAST(year(ddate) AS INTEGER) AS year, CAST(arg_max(latest_value, ddate) AS DOUBLE) AS figure
  FROM history GROUP BY ALL
)
SELECT industry, tag, uom, qtrs, year, count(*) AS companies, quantile_cont(figure, 0.25) AS p25,
       quantile_cont(figure, 0.5) AS median, quantile_cont(figure, 0.75) AS p75
FROM yearly JOIN companies USING (cik) GROUP BY ALL"""

STATEMENTS_AS_FILED = _STAGED + r""",
figures AS (
  SELECT dataset, adsh, tag, version, ddate, qtrs, uom, arg_min(value, line_no) AS value
  FROM staged WHERE coreg IS NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT p.line_no, p.dataset, p.adsh, trim(p.stmt, E' \t\n\x0b\f\r') AS statement, TRY_CAST(p.report AS INTEGER) AS report,
       TRY_CAST(p.line AS INTEGER) AS line, p.tag, p.plabel AS label, f.ddate, f.qtrs, f.uom,
       CASE WHEN p.negating = '1' THEN -f.value ELSE f.value END AS value
FROM presentations p LEFT JOIN figures f USING (dataset, adsh, tag, version)"""

# Every quarter is looked up by its own month-end date.
QUARTERLY_GROWTH = f"""
WITH quarters AS ({STANDALONE_QUARTERS}),
ends AS (SELECT * FROM quarters WHERE ddate = last_day(ddate))
SELECT q.cik, q.tag, q.uom, q.ddate, q.value, y.value AS year_earlier,
       CASE WHEN y.value <> 0 THEN CAST(q.value - y.value AS DOUBLE) / abs(CAST(y.value AS DOUBLE)) END AS growth,
       CAST(q.value + a.value + b.value + c.value AS DECIMAL(31,4)) AS trailing_year
FROM quarters q""" + "".join(f"""
LEFT JOIN ends {t} ON q.ddate = last_day(q.ddate) AND {t}.cik = q.cik AND {t}.tag = q.tag AND {t}.uom = q.uom
  AND {t}.ddate = last_day(q.ddate - INTERVAL {n} MONTH)""" for t, n in (("a", 3), ("b", 6), ("c", 9), ("y", 12)))

MISSCALED_FIGURES = _HISTORY + """,
judged AS (
  SELECT *, list_sort(list(abs(latest_value)) OVER (PARTITION BY cik, tag, uom, qtrs)) AS sizes
  FROM history WHERE latest_value <> 0
),
medians AS (
  SELECT *, sizes[(len(sizes) + 1) // 2] + sizes[len(sizes) // 2 + 1] AS twice FROM judged WHERE len(sizes) >= 3
)
SELECT cik, tag, uom, ddate, qtrs, latest_value AS value, latest_adsh, CAST(twice AS DOUBLE) / 2 AS typical,
       CAST(abs(latest_value) AS DOUBLE) / (CAST(twice AS DOUBLE) / 2) AS ratio
FROM medians WHERE abs(latest_value) * 2 >= twice * 1000 OR abs(latest_value) * 2000 <= twice"""

CONCEPT_SUCCESSORS = _HISTORY.replace("WITH staged", "WITH RECURSIVE staged", 1) + """,
reports AS (SELECT *, row(accepted, dataset, adsh) AS filing FROM ordered),
figure AS (
  SELECT cik, tag, uom, ddate, qtrs, arg_min(value, n) AS first_value, arg_max(value, n) AS latest_value,
         min(filing) AS first_filing FROM reports GROUP BY ALL
),
used AS (SELECT cik, tag, max(filing) AS last_use FROM reports GROUP BY ALL),
moved AS (
  SELECT a.cik, a.tag AS old_tag, b.tag AS new_tag, count(*) AS matches
  FROM figure a JOIN used USING (cik, tag) JOIN figure b
    ON a.cik = b.cik AND a.uom = b.uom AND a.ddate = b.ddate AND a.qtrs = b.qtrs AND a.latest_value = b.first_value
  WHERE a.tag <> b.tag AND a.latest_value <> 0 AND b.first_filing > last_use GROUP BY ALL
),
links AS (
  SELECT cik, old_tag, new_tag, matches FROM moved
  QUALIFY row_number() OVER (PARTITION BY cik, old_tag ORDER BY matches DESC, new_tag) = 1
),
steps AS (
  SELECT cik, old_tag, new_tag AS reached, 1 AS step FROM links
  UNION ALL
  SELECT s.cik, s.old_tag, l.new_tag, s.step + 1 FROM steps s JOIN links l ON l.cik = s.cik AND l.old_tag = s.reached
)
SELECT cik, old_tag, new_tag, matches, (SELECT arg_max(reached, step) FROM steps s
                                        WHERE s.cik = l.cik AND s.old_tag = l.old_tag) AS current_tag
FROM links l"""

REPORTING_GAPS = """
WITH covered AS (
  SELECT DISTINCT cik, date_trunc('quarter', CAST(try_strptime(period[1:8], '%Y%m%d') AS DATE)) AS q
  FROM submissions WHERE form IN ('10-Q', '10-K', '10-Q/A', '10-K/A') AND regexp_full_match(period[1:8], '[0-9]{8}')
),
missing AS (  -- every quarter between a company's first and last one that it does not cover
  SELECT cik, unnest(generate_series(min(q), max(q), INTERVAL 3 MONTH)) AS q FROM covered WHERE q IS NOT NULL GROUP BY cik
  EXCEPT SELECT cik, q FROM covered
),
runs AS (
  SELECT *, year(q) * 4 + quarter(q) - row_number() OVER (PARTITION BY cik ORDER BY q) AS run FROM missing
)
SELECT cik, year(min(q)) || 'q' || quarter(min(q)) AS first_missing, year(max(q)) || 'q' || quarter(max(q)) AS last_missing,
       count(*) AS quarters
FROM runs GROUP BY cik, run"""
