WITH holdings AS (
  SELECT as_of_date, market_cap, growth AS held_growth
  FROM index_universe_strict JOIN forward_returns USING (as_of_date, ticker)
  WHERE market_cap > 0
), periods AS (
  SELECT as_of_date, lead(as_of_date) OVER (ORDER BY as_of_date) AS next_date,
         count(market_cap) AS n_held, coalesce(sum(market_cap), 0) AS total_market_cap,
         coalesce(sum(market_cap * held_growth) / sum(market_cap), 1) AS growth
  FROM rebalance_dates LEFT JOIN holdings USING (as_of_date)
  GROUP BY as_of_date
)
SELECT *, 100 * product(growth) OVER (ORDER BY as_of_date) AS level
FROM periods
WHERE next_date IS NOT NULL
