WITH steps AS (
  SELECT ticker, date, close, lag(date) OVER w AS since, lag(close) OVER w AS previous
  FROM clean_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), growth AS (
  SELECT ticker, date,
         coalesce((SELECT product(split_ratio) FROM scan_splits s
                   WHERE s.ticker = b.ticker AND s.date > since AND s.date <= b.date), 1) AS factor,
         coalesce((SELECT sum(dividend_amount) FROM scan_dividends d
                   WHERE d.ticker = b.ticker AND d.date > since AND d.date <= b.date), 0) AS paid,
         close, previous
  FROM steps b
)
SELECT ticker, date, close * factor / previous AS price_growth,
       (close + paid) * factor / previous AS total_growth,
       coalesce(product(total_growth) OVER (PARTITION BY ticker ORDER BY date), 1) AS total_index
FROM growth
