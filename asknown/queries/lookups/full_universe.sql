SELECT * EXCLUDE (is_strict)
FROM snapshots_by_mode SEMI JOIN rebalance_dates USING (as_of_date)
WHERE NOT is_strict AND ticker IN (SELECT ticker FROM clean_bars)
