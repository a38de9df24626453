SELECT adsh, tag, qtrs, cik, filed_date, period_date, fact_date, value,
       count(*) OVER (PARTITION BY adsh, tag, qtrs) AS n_candidates
FROM build_facts
WHERE cik IS NOT NULL AND filed_date IS NOT NULL AND qtrs IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY adsh, tag, qtrs ORDER BY fact_date DESC NULLS LAST, value DESC NULLS LAST) = 1
