SELECT adsh, cik, filed_date, period_date, form, count(*) AS n_facts,
       row_number() OVER (
         PARTITION BY cik ORDER BY filed_date, period_date NULLS FIRST, adsh) AS filing_no
FROM build_facts
WHERE cik IS NOT NULL AND filed_date IS NOT NULL
GROUP BY adsh, cik, filed_date, period_date, form
