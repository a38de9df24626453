WITH stated AS (
  SELECT f.cik, tag, qtrs, uom, fact_date, adsh, f.filed_date, filing_no, max(value) AS value
  FROM build_facts f JOIN distinct_filings USING (adsh)
  WHERE fact_date IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL
), changed AS (
  SELECT *, lag(value) OVER (
    PARTITION BY cik, tag, qtrs, uom, fact_date ORDER BY filing_no) AS previous_value
  FROM stated
  QUALIFY previous_value IS NULL OR previous_value <> value
)
SELECT cik, tag, qtrs, uom, fact_date, row_number() OVER w AS version_no, value, previous_value,
       adsh, filed_date AS known_from, lead(filed_date) OVER w AS known_until
FROM changed
WINDOW w AS (PARTITION BY cik, tag, qtrs, uom, fact_date ORDER BY filing_no)
