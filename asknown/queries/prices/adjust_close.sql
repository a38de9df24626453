SELECT b.ticker, b.date, close AS close_unadj, coalesce(product(split_ratio), 1) AS factor,
       close / factor AS close_adj
FROM clean_bars b
LEFT JOIN scan_splits s ON s.ticker = b.ticker AND s.date > b.date AND s.date <= DATE '2023-12-29'
WHERE b.date <= DATE '2023-12-29'
GROUP BY b.ticker, b.date, close
