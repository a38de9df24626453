WITH usable AS (
  SELECT f.cik, adsh, filing_no,
         CASE WHEN accepted > (filed_date + TIME '16:00') AT TIME ZONE 'America/New_York'
              THEN filed_date + 1 ELSE filed_date END AS usable_from
  FROM distinct_filings f JOIN filing_subs USING (adsh)
)
SELECT probe_id, ticker, as_of_date, adsh, usable_from,
       adsh IS DISTINCT FROM latest_filing_adsh AS differs
FROM asof_filing p LEFT JOIN usable u ON u.cik = p.cik AND usable_from <= as_of_date
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY filing_no DESC) = 1
