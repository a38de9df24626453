-- Every ticker and day that a lookup or a universe asks about, with what was in force then.
WITH asked AS (
  SELECT ticker, as_of_date FROM probes
  UNION
  SELECT ticker, unnest((SELECT list(as_of_date) FROM rebalance_dates))
  FROM (SELECT ticker FROM clean_bars UNION SELECT ticker FROM membership_timeline)
  UNION
  SELECT ticker, DATE '2024-06-30' FROM membership_timeline
  UNION
  SELECT ticker, as_of_date FROM members_by_session
), share_counts AS (
  SELECT v.cik, v.filed_date, adsh, try_cast(trunc(value) AS BIGINT) AS shares
  FROM filing_values v JOIN distinct_filings USING (adsh)
  WHERE tag = 'CommonStockSharesOutstanding' AND qtrs = 0
  QUALIFY filing_no = max(filing_no) OVER (PARTITION BY v.cik, v.filed_date)
), last_filings AS (
  SELECT * FROM distinct_filings
  QUALIFY filing_no = max(filing_no) OVER (PARTITION BY cik, filed_date)
)
SELECT a.ticker, a.as_of_date,
       p.date AS price_date, open, high, low, close_unadj AS close, close_adj, volume,
       p.date IS NOT NULL AS has_price,
       coalesce(p.date = as_of_date, false) AS is_trading_day,
       CASE WHEN p.date < as_of_date
            THEN format('No trading data on {}; using last available: {}', as_of_date, p.date)
            ELSE '' END AS data_warnings,
       last_bar.date AS last_trading_date,
       coalesce(last_bar.date < as_of_date, false) AS is_delisted,
       p.date AS strict_last_trading_date,
       coalesce(market.date - p.date > 10, false) AS strict_is_delisted,
       entry_date IS NOT NULL AS in_sp500, entry_date AS sp500_entry_date,
       exit_date AS sp500_exit_date,
       c.cik, f.adsh AS latest_filing_adsh, f.filed_date AS latest_filing_date,
       f.period_date AS latest_period_end, f.form AS latest_form,
       f.adsh IS NOT NULL AS has_fundamentals,
       s.adsh AS shares_adsh, s.shares AS shares_outstanding
FROM asked a
ASOF LEFT JOIN process_prices p ON p.ticker = a.ticker AND p.date <= as_of_date
ASOF LEFT JOIN (SELECT DISTINCT date FROM clean_bars) market ON market.date <= as_of_date
LEFT JOIN (SELECT ticker, max(date) AS date FROM clean_bars GROUP BY ticker) last_bar
  ON last_bar.ticker = p.ticker
LEFT JOIN membership_timeline m
  ON m.ticker = a.ticker AND entry_date <= as_of_date
  AND as_of_date < coalesce(exit_date, DATE 'infinity')
LEFT JOIN ticker_companies c ON c.ticker = a.ticker
ASOF LEFT JOIN last_filings f ON f.cik = c.cik AND f.filed_date <= as_of_date
ASOF LEFT JOIN share_counts s ON s.cik = c.cik AND s.filed_date <= as_of_date
