WITH modes AS (
  SELECT *, unnest([false, true]) AS is_strict,
         coalesce((SELECT product(split_ratio) FROM scan_splits s
                   WHERE s.ticker = a.ticker AND s.date > price_date AND s.date <= as_of_date), 1)
           AS factor
  FROM asked_days a
)
SELECT a.is_strict, ticker, as_of_date, close,
       CASE WHEN a.is_strict THEN close / factor ELSE close_adj END AS close_adj,
       open, high, low, volume, is_trading_day,
       CASE WHEN a.is_strict THEN strict_is_delisted ELSE is_delisted END AS is_delisted,
       CASE WHEN a.is_strict THEN price_date ELSE last_trading_date END AS last_trading_date,
       close * nullif(shares_outstanding, 0) AS market_cap, shares_outstanding,
       latest_filing_adsh, latest_filing_date, latest_period_end, latest_form,
       revenue_ttm, net_income_ttm, eps_basic_ttm, eps_diluted_ttm, operating_income_ttm,
       total_assets, total_liabilities, stockholders_equity, cash_and_equivalents, long_term_debt,
       operating_cash_flow_ttm, capex_ttm, free_cash_flow_ttm,
       in_sp500, sp500_entry_date,
       CASE WHEN NOT a.is_strict THEN sp500_exit_date END AS sp500_exit_date,
       close / nullif(eps_basic_ttm, 0) AS pe_ratio,
       market_cap / nullif(stockholders_equity, 0) AS pb_ratio,
       has_price, has_fundamentals, data_warnings
FROM modes a
LEFT JOIN balance_sheet b ON b.adsh = latest_filing_adsh
LEFT JOIN ttm_statement_by_mode t
  ON t.is_strict = a.is_strict AND t.cik = a.cik AND t.filed_date = latest_filing_date
