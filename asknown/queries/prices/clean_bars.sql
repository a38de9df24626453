WITH newest AS (
  SELECT * FROM dated_bars
  WHERE date IS NOT NULL AND close > 0
  QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY fetched_at DESC, ts DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST, stock_splits DESC NULLS LAST) = 1
)
SELECT ticker, date, open, high, low, close, volume, stock_splits,
       coalesce(volume = 0, false) AS volume_zero,
       coalesce(abs(close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1) > 0.5
                AND stock_splits = 0, false) AS price_gap_flag
FROM newest
