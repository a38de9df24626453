-- The names from the first one that fits under the ceiling on share what the larger ones leave.
WITH ranked AS (
  SELECT as_of_date, ticker, market_cap, 3 / count(*) OVER (PARTITION BY as_of_date) AS ceiling,
         row_number() OVER w - 1 AS n_larger,
         sum(market_cap) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest,
         (1 - n_larger * ceiling) / rest AS scale
  FROM index_universe_strict
  WHERE market_cap > 0 AND NOT is_delisted
  WINDOW w AS (PARTITION BY as_of_date ORDER BY market_cap DESC, ticker)
), scales AS (
  SELECT as_of_date, arg_min(scale, n_larger) AS final_scale
  FROM ranked WHERE scale * market_cap <= ceiling GROUP BY as_of_date
)
SELECT as_of_date, ticker, market_cap, least(ceiling, final_scale * market_cap) AS weight
FROM ranked JOIN scales USING (as_of_date)
