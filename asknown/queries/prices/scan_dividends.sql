SELECT (ts AT TIME ZONE 'America/New_York')::DATE AS date, dividend_amount, ticker
FROM raw_dividends
WHERE ts IS NOT NULL AND isfinite(dividend_amount) AND dividend_amount > 0
