WITH holders AS (
  SELECT ticker, fetched_on, cik, title FROM load_cik_map
  WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, fetched_on ORDER BY doc_id, position) = 1
), ended AS (
  SELECT *, (
    SELECT min(d.fetched_on) FROM (SELECT DISTINCT fetched_on FROM holders) d
    WHERE d.fetched_on > h.fetched_on AND NOT EXISTS (
      SELECT 1 FROM holders o
      WHERE o.fetched_on = d.fetched_on AND o.ticker = h.ticker AND o.cik = h.cik)) AS valid_to
  FROM holders h
)
SELECT ticker, min(fetched_on) AS valid_from, valid_to, cik,
       last(title ORDER BY fetched_on) AS title
FROM ended
GROUP BY ticker, valid_to, cik
