WITH logged AS (
  SELECT ticker, date, count(*) AS n, product(split_ratio) AS logged_ratio
  FROM scan_splits GROUP BY ALL
)
SELECT ticker, date, coalesce(n, 0) AS n_logged, logged_ratio, nullif(stock_splits, 0) AS bar_ratio,
       CASE WHEN close IS NULL THEN 'no_bar'
            WHEN n IS NULL THEN 'bar_only'
            WHEN bar_ratio IS NULL THEN 'log_only'
            WHEN abs(bar_ratio - logged_ratio) <= 1e-6 * logged_ratio THEN 'agree'
            ELSE 'differ' END AS status
FROM logged FULL JOIN clean_bars USING (ticker, date)
WHERE n IS NOT NULL OR stock_splits <> 0
