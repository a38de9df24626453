SELECT * EXCLUDE (is_strict)
FROM snapshots_by_mode SEMI JOIN constituents_on USING (ticker, as_of_date)
WHERE NOT is_strict
