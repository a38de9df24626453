SELECT probe_id, ticker, cik, title, coalesce(n_companies, 0) AS n_companies
FROM probes LEFT JOIN ticker_companies USING (ticker)
