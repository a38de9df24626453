SELECT probe_id, ticker, as_of_date, shares_adsh, shares_outstanding FROM answered_probes
