SELECT m.ticker, entry_date, count(date) AS n_bars, avg(volume) AS avg_volume,
       (SELECT count(*) FROM build_facts JOIN ticker_companies c USING (cik)
        WHERE c.ticker = m.ticker AND filed_date BETWEEN entry_date AND DATE '2023-12-29'
       ) AS n_facts
FROM membership_timeline m
LEFT JOIN process_prices p ON p.ticker = m.ticker AND date BETWEEN entry_date AND DATE '2023-12-29'
WHERE entry_date <= DATE '2023-12-29' AND coalesce(exit_date > DATE '2023-12-29', true)
GROUP BY m.ticker, entry_date
