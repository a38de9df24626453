WITH bought AS (
  SELECT as_of_date, ticker, pe_ratio, next_date, growth
  FROM index_universe_strict JOIN holding_returns USING (as_of_date, ticker)
  WHERE schedule = 'january' AND pe_ratio > 0 AND as_of_date - last_trading_date <= 10
  QUALIFY row_number() OVER (PARTITION BY as_of_date ORDER BY round(pe_ratio, 6), ticker)
          <= ceil(count(*) OVER (PARTITION BY as_of_date) / 5)
), years AS (
  SELECT as_of_date, 1 / count(*) AS weight,
         product(avg(growth)) OVER (ORDER BY as_of_date) AS wealth
  FROM bought GROUP BY as_of_date
)
SELECT as_of_date, ticker, pe_ratio, weight, next_date AS sold_on, growth, wealth
FROM bought JOIN years USING (as_of_date)
