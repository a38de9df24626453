WITH days AS (
  SELECT cik, filed_date, max(filing_no) AS newest FROM distinct_filings GROUP BY ALL
), versions AS (
  SELECT d.cik, d.filed_date, tag, qtrs, v.period_date, v.adsh, value
  FROM days d
  JOIN distinct_filings f ON f.cik = d.cik AND filing_no BETWEEN newest - 7 AND newest
  JOIN filing_values v ON v.adsh = f.adsh AND qtrs IN (1, 4)
  JOIN flow_tags USING (tag)
  QUALIFY filing_no = max(filing_no) OVER (
    PARTITION BY d.cik, d.filed_date, tag, qtrs, v.period_date)
)
SELECT cik, filed_date, tag, qtrs,
       (row_number() OVER (
         PARTITION BY cik, filed_date, tag, qtrs ORDER BY period_date DESC NULLS LAST))::INT
         AS recency,
       period_date, adsh, value
FROM versions
QUALIFY recency <= 4 / qtrs
