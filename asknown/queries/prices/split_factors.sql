SELECT as_of_date, d.ticker, d.date AS split_date, product(split_ratio) AS factor
FROM (SELECT DISTINCT ticker, date FROM scan_splits) d
JOIN rebalance_dates ON d.date <= as_of_date
JOIN scan_splits s ON s.ticker = d.ticker AND s.date BETWEEN d.date AND as_of_date
GROUP BY ALL
