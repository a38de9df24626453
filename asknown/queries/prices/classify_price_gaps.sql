WITH steps AS (
  SELECT *, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
         price_gap_flag AND lead(close) OVER w / lag(close) OVER w BETWEEN 0.9e0 AND 1.1e0 AS spike
  FROM clean_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), marked AS (
  SELECT *, lag(spike) OVER (PARTITION BY ticker ORDER BY date) AS after_spike FROM steps
)
SELECT ticker, date, close, previous_close,
       CASE WHEN EXISTS (SELECT 1 FROM scan_splits s WHERE s.ticker = m.ticker
                         AND s.date > previous_date AND s.date <= m.date) THEN 'logged_split'
            WHEN spike THEN 'spike'
            WHEN after_spike THEN 'rebound'
            WHEN EXISTS (SELECT 1 FROM (VALUES (2), (3), (4), (5), (10)) r(n)
                         WHERE greatest(close, previous_close) / least(close, previous_close) / n
                               BETWEEN 0.95e0 AND 1.05e0) THEN 'missed_split'
            ELSE 'unexplained' END AS cause
FROM marked m
WHERE price_gap_flag
