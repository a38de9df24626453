WITH RECURSIVE links AS (
  SELECT DISTINCT ticker, cik FROM ticker_map WHERE ticker IS NOT NULL
), reach AS (
  SELECT ticker, cik FROM links
  UNION
  SELECT reach.ticker, far.cik
  FROM reach JOIN links near ON near.cik = reach.cik JOIN links far ON far.ticker = near.ticker
)
SELECT ticker, min(cik) AS group_cik, count(*) AS n_companies,
       count(*) OVER (PARTITION BY min(cik)) AS n_tickers, count(*) > 1 AS ambiguous
FROM reach
GROUP BY ticker
