SELECT seq, 'add' AS action, date, ticker_added AS ticker
FROM normalize_changes WHERE ticker_added IS NOT NULL
UNION ALL
SELECT seq, 'remove', date, ticker_removed
FROM normalize_changes WHERE ticker_removed IS NOT NULL
