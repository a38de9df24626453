SELECT as_of_date, ticker, count(*) FILTER (date > as_of_date - 91) AS n_bars,
       coalesce(product(price_growth), 1) AS momentum,
       stddev_samp(ln(price_growth)) FILTER (date > as_of_date - 91) AS volatility,
       avg(close * volume) FILTER (date > as_of_date - 91) AS avg_traded_value
FROM clean_bars
JOIN total_return_series USING (ticker, date)
JOIN rebalance_dates ON date > as_of_date - 365 AND date <= as_of_date
GROUP BY as_of_date, ticker
HAVING n_bars > 0
