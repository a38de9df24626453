SELECT ticker, ts, fetched_at, (ts AT TIME ZONE 'America/New_York')::DATE AS date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits
FROM raw_bars
