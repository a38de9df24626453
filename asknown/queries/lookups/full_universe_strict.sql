SELECT * EXCLUDE (is_strict)
FROM snapshots_by_mode SEMI JOIN rebalance_dates USING (as_of_date)
WHERE is_strict AND has_price
