SELECT * EXCLUDE (ts, fetched_at) FROM dated_bars
