SELECT * EXCLUDE (is_strict)
FROM (SELECT DISTINCT cik, filed_date FROM distinct_filings)
LEFT JOIN (SELECT * FROM ttm_statement_by_mode WHERE NOT is_strict) USING (cik, filed_date)
