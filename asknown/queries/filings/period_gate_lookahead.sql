WITH naive AS (
  SELECT as_of_date, cik, filed_date - as_of_date AS early
  FROM rebalance_dates JOIN distinct_filings ON period_date <= as_of_date
  QUALIFY row_number() OVER (PARTITION BY as_of_date, cik ORDER BY period_date DESC, filed_date) = 1
)
SELECT as_of_date, count(cik) AS n_companies, count(*) FILTER (early > 0) AS n_leaking,
       avg(early) FILTER (early > 0) AS avg_days_early,
       (max(early) FILTER (early > 0))::INT AS max_days_early
FROM rebalance_dates LEFT JOIN naive USING (as_of_date)
GROUP BY as_of_date
