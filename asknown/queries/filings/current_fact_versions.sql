SELECT cik, tag, qtrs, period_date, adsh, filed_date, value,
       count(*) OVER (PARTITION BY cik, tag, qtrs, period_date) AS n_versions
FROM filing_values
WHERE filed_date <= DATE '2024-06-30' AND period_date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cik, tag, qtrs, period_date ORDER BY filed_date DESC, adsh DESC) = 1
