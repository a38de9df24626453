SELECT * EXCLUDE (stock_splits), (DATE '2024-06-30' - date)::INT AS age_days
FROM clean_bars
WHERE date <= DATE '2024-06-30'
QUALIFY date = max(date) OVER (PARTITION BY ticker)
