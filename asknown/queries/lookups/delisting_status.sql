SELECT probe_id, ticker, as_of_date, last_trading_date, is_delisted, strict_last_trading_date,
       strict_is_delisted
FROM answered_probes
