SELECT ticker, cik, title, count(DISTINCT cik) OVER (PARTITION BY ticker) AS n_companies
FROM ticker_map
QUALIFY seq = min(seq) OVER (PARTITION BY ticker)
