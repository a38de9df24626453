WITH effective AS (
  SELECT * FROM index_events
  QUALIFY action <> lag(action, 1, 'remove') OVER (PARTITION BY ticker ORDER BY date, seq, action)
)
SELECT ticker, date AS entry_date,
       lead(date) OVER (PARTITION BY ticker ORDER BY date, seq, action) AS exit_date
FROM effective
QUALIFY action = 'add'
