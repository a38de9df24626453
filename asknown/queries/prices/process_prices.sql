SELECT date, ticker, open, high, low, close AS close_unadj,
       close / coalesce((
         SELECT product(split_ratio) FROM scan_splits s
         WHERE s.ticker = b.ticker AND s.date > b.date AND s.date <= DATE '2024-12-31'), 1
       ) AS close_adj,
       volume, volume_zero, price_gap_flag
FROM clean_bars b
