SELECT as_of_date, ticker, close, is_trading_day, is_delisted, latest_filing_adsh,
       shares_outstanding, revenue_ttm, eps_basic_ttm, stockholders_equity, market_cap, pe_ratio,
       pb_ratio
FROM members_by_session JOIN snapshots_by_mode USING (as_of_date, ticker)
WHERE is_strict
