SELECT probe_id, ticker, as_of_date, cik, latest_filing_adsh, latest_filing_date,
       latest_period_end, latest_form, has_fundamentals
FROM answered_probes
