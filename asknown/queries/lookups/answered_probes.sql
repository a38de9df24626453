SELECT probe_id, a.*
FROM probes p
JOIN asked_days a
  ON a.ticker IS NOT DISTINCT FROM p.ticker AND a.as_of_date IS NOT DISTINCT FROM p.as_of_date
