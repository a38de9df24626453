SELECT probe_id, ticker, as_of_date, in_sp500, sp500_entry_date, sp500_exit_date
FROM answered_probes
