WITH spans AS (
  SELECT * FROM filing_values
  WHERE filed_date <= DATE '2024-12-31' AND period_date IS NOT NULL AND qtrs BETWEEN 1 AND 4
    AND tag IN (SELECT tag FROM flow_tags WHERE tag NOT LIKE 'EarningsPerShare%')
  QUALIFY value IS NOT NULL AND row_number() OVER (
    PARTITION BY cik, tag, qtrs, period_date ORDER BY filed_date DESC, adsh DESC) = 1
), ways AS (
  SELECT s.cik, s.tag, s.period_date, s.qtrs, e.period_date AS earlier_date,
         CASE WHEN s.qtrs = 1 THEN s.value ELSE s.value - e.value END AS value
  FROM spans s
  LEFT JOIN spans e ON e.cik = s.cik AND e.tag = s.tag AND e.qtrs = s.qtrs - 1
                   AND s.period_date - e.period_date BETWEEN 80 AND 100
)
SELECT cik, tag, period_date, value,
       CASE WHEN qtrs = 1 THEN 'reported' WHEN value IS NULL THEN 'unknown' ELSE 'derived' END
         AS source
FROM ways
QUALIFY row_number() OVER (
  PARTITION BY cik, tag, period_date ORDER BY value IS NULL, qtrs, earlier_date DESC) = 1
