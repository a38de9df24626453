SELECT * FROM non_price_summary
UNION ALL
SELECT 'prices', strftime(date, '%Y-%m') AS slice, count(*), count(DISTINCT ticker),
       count(DISTINCT date), min(date), max(date), count(*) FILTER (price_gap_flag), sum(close_adj)
FROM process_prices SEMI JOIN membership_timeline USING (ticker)
GROUP BY slice
