WITH seeded_events AS (
  SELECT *, false AS seeded FROM index_events
  UNION ALL
  SELECT 0, 'add', list_date, ticker, true
  FROM scan_constituent_snapshots l
  WHERE list_date = (SELECT min(list_date) FROM scan_constituent_snapshots)
    AND NOT EXISTS (SELECT 1 FROM index_events e WHERE e.ticker = l.ticker AND date <= list_date)
), effective AS (
  SELECT * FROM seeded_events
  QUALIFY action <> lag(action, 1, 'remove') OVER (PARTITION BY ticker ORDER BY date, seq, action)
)
SELECT ticker, date AS entry_date,
       lead(date) OVER (PARTITION BY ticker ORDER BY date, seq, action) AS exit_date, seeded
FROM effective
QUALIFY action = 'add'
