SELECT cik, (row_number() OVER (PARTITION BY cik ORDER BY filing_no DESC))::INT AS recency,
       adsh, filed_date, period_date, form
FROM distinct_filings
WHERE filed_date <= DATE '2024-06-30'
QUALIFY recency <= 8
