SELECT * EXCLUDE (is_strict)
FROM snapshots_by_mode
WHERE NOT is_strict AND in_sp500 AND as_of_date = DATE '2024-06-30'
