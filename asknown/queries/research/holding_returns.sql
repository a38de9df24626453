-- Growth between consecutive rebalance dates, and between the January trade dates.
WITH schedules AS (
  SELECT 'rebalance' AS schedule, as_of_date FROM rebalance_dates
  UNION
  SELECT 'january', max(as_of_date) FROM rebalance_dates
  WHERE month(as_of_date) = 1 GROUP BY year(as_of_date)
  UNION
  SELECT 'january', max(as_of_date) FROM rebalance_dates
), periods AS (
  SELECT *, lead(as_of_date) OVER (PARTITION BY schedule ORDER BY as_of_date) AS next_date
  FROM schedules QUALIFY next_date IS NOT NULL
), starts AS (
  SELECT schedule, as_of_date, next_date, ticker, date, close
  FROM periods JOIN clean_bars ON date BETWEEN as_of_date - 10 AND as_of_date
  QUALIFY date = max(date) OVER (PARTITION BY schedule, as_of_date, ticker)
)
SELECT schedule, as_of_date, a.ticker, next_date,
       z.close * coalesce((
         SELECT product(split_ratio) FROM scan_splits s
         WHERE s.ticker = a.ticker AND s.date > a.date AND s.date <= z.date), 1
       ) / a.close AS growth,
       next_date - z.date > 10 AS stopped
FROM starts a ASOF JOIN clean_bars z ON z.ticker = a.ticker AND z.date <= next_date
