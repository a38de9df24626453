WITH factored AS (
  SELECT p.*, f.filed_date AS shares_filed_date,
         CASE WHEN price_date IS NOT NULL AND f.filed_date IS NOT NULL THEN coalesce((
           SELECT product(CASE WHEN s.date <= price_date THEN split_ratio ELSE 1 / split_ratio END)
           FROM scan_splits s
           WHERE s.ticker = p.ticker AND (s.date <= price_date) != (s.date <= f.filed_date)), 1)
         END AS split_factor
  FROM answered_probes p LEFT JOIN distinct_filings f ON f.adsh = shares_adsh
)
SELECT probe_id, ticker, as_of_date, price_date, close, shares_adsh, shares_filed_date,
       shares_outstanding, split_factor, shares_outstanding * split_factor AS shares_adj,
       close * nullif(shares_outstanding, 0) AS market_cap,
       market_cap * split_factor AS market_cap_adj
FROM factored
