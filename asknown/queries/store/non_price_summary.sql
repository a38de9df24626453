SELECT 'fundamentals' AS stored_table, quarter AS slice, count(*) AS n_rows,
       count(DISTINCT adsh) AS n_keys, count(DISTINCT filed_date) AS n_dates,
       min(filed_date) AS first_date, max(filed_date) AS last_date,
       NULL::BIGINT AS n_gap_flags, NULL::DOUBLE AS sum_close_adj
FROM build_facts GROUP BY quarter
UNION ALL
SELECT 'membership', 'all', count(*), count(DISTINCT ticker), count(DISTINCT entry_date),
       min(entry_date), max(entry_date), NULL, NULL
FROM membership_timeline HAVING count(*) > 0
UNION ALL
SELECT 'cik_map', 'all', count(*), count(DISTINCT ticker), 0, NULL, NULL, NULL, NULL
FROM ticker_map HAVING count(*) > 0
