-- What must change when the data after the cut is removed, stated without a second run.
WITH members AS (
  SELECT *,
         (SELECT max(date) FROM clean_bars b
          WHERE b.ticker = u.ticker AND has_price AND date <= DATE '2022-12-31') AS last_by_cut,
         (SELECT product(split_ratio) FROM scan_splits s WHERE s.ticker = u.ticker AND has_price
          AND date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS later_splits
  FROM index_universe u
  WHERE as_of_date <= DATE '2022-12-31'
)
SELECT 'default' AS mode, as_of_date, count(*) AS n_rows,
       count(*) FILTER (abs(later_splits - 1) > 1e-9) AS n_close_adj,
       count(*) FILTER (last_by_cut <> last_trading_date) AS n_last_trading_date,
       count(*) FILTER ((last_by_cut < as_of_date) <> is_delisted) AS n_is_delisted,
       count(*) FILTER (sp500_exit_date > DATE '2022-12-31') AS n_exit_date,
       0::BIGINT AS n_other
FROM members GROUP BY as_of_date
UNION ALL
SELECT 'strict', as_of_date, count(*), 0, 0, 0, 0, 0 FROM members GROUP BY as_of_date
