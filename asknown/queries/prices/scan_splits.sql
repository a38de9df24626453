SELECT (ts AT TIME ZONE 'America/New_York')::DATE AS date, split_ratio, ticker
FROM raw_splits
WHERE ts IS NOT NULL AND isfinite(split_ratio) AND split_ratio > 0
