SELECT probe_id, s.* EXCLUDE (is_strict)
FROM probes p
JOIN snapshots_by_mode s
  ON s.ticker IS NOT DISTINCT FROM p.ticker AND s.as_of_date IS NOT DISTINCT FROM p.as_of_date
WHERE NOT is_strict
