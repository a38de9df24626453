SELECT probe_id, ticker, as_of_date, price_date, open, high, low, close, close_adj, volume,
       has_price, is_trading_day, data_warnings
FROM answered_probes
