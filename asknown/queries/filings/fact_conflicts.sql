WITH own AS (
  SELECT adsh, tag, qtrs, max(value) AS own_value, true AS has_own
  FROM segment_facts
  WHERE fact_date = period_date AND coalesce(segments, '') = '' AND uom IN ('USD', 'shares')
  GROUP BY adsh, tag, qtrs
)
SELECT adsh, tag, qtrs, cik, value AS picked_value, own_value,
       CASE WHEN has_own THEN 'overridden' ELSE 'no_own_total' END AS problem
FROM filing_values LEFT JOIN own USING (adsh, tag, qtrs)
WHERE period_date IS NOT NULL AND (has_own IS NULL OR value IS DISTINCT FROM own_value)
