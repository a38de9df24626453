WITH ranked AS (
  SELECT as_of_date, pb_ratio, market_cap, growth,
         5 * (row_number() OVER (PARTITION BY as_of_date ORDER BY pb_ratio, ticker) - 1)
           // count(*) OVER (PARTITION BY as_of_date) + 1 AS fifth
  FROM index_universe_strict JOIN forward_returns USING (as_of_date, ticker)
  WHERE pb_ratio > 0 AND market_cap > 0
)
SELECT as_of_date, fifth::INT AS quintile, count(*) AS n_tickers, max(pb_ratio) AS max_pb_ratio,
       avg(growth) AS equal_growth, sum(growth * market_cap) / sum(market_cap) AS weighted_growth
FROM ranked
GROUP BY ALL
