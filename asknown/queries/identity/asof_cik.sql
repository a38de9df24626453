SELECT probe_id, p.ticker, as_of_date, cik, title
FROM probes p
LEFT JOIN ticker_identity_history h
  ON h.ticker = p.ticker AND valid_from <= as_of_date
  AND as_of_date < coalesce(valid_to, DATE 'infinity')
