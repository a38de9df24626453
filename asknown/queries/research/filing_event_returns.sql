WITH bars AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
  FROM clean_bars
)
SELECT adsh, c.ticker, filed_date, form, base.date AS base_date,
       one.close * coalesce((
         SELECT product(split_ratio) FROM scan_splits s
         WHERE s.ticker = c.ticker AND s.date > base.date AND s.date <= one.date), 1
       ) / base.close AS growth_1,
       five.close * coalesce((
         SELECT product(split_ratio) FROM scan_splits s
         WHERE s.ticker = c.ticker AND s.date > base.date AND s.date <= five.date), 1
       ) / base.close AS growth_5
FROM distinct_filings
JOIN ticker_companies c USING (cik)
ASOF JOIN bars base ON base.ticker = c.ticker AND base.date < filed_date
ASOF JOIN bars known ON known.ticker = c.ticker AND known.date <= filed_date
LEFT JOIN bars one ON one.ticker = c.ticker AND one.n = known.n + 1
LEFT JOIN bars five ON five.ticker = c.ticker AND five.n = known.n + 5
WHERE filed_date - base.date <= 10
