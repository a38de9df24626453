SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(date) AS n_bars
FROM (SELECT ticker FROM clean_bars UNION SELECT ticker FROM probes WHERE ticker IS NOT NULL)
LEFT JOIN clean_bars USING (ticker)
GROUP BY ticker
