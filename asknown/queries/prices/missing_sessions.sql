WITH steps AS (
  SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
  FROM clean_bars
)
SELECT ticker, min(s.date) AS first_missing, max(s.date) AS last_missing, count(*) AS n_sessions
FROM steps
JOIN (SELECT DISTINCT date FROM clean_bars) s ON s.date > previous AND s.date < steps.date
GROUP BY ticker, steps.date
