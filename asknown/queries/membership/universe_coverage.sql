WITH days AS (
  SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous FROM rebalance_dates
), members AS (
  SELECT as_of_date, ticker, cik,
         (SELECT max(date) FROM clean_bars b WHERE b.ticker = m.ticker AND date <= as_of_date)
           AS bar,
         EXISTS (SELECT 1 FROM distinct_filings f WHERE f.cik = c.cik AND filed_date <= as_of_date)
           AS has_filing
  FROM constituents_on m LEFT JOIN ticker_companies c USING (ticker)
), stayed AS (
  SELECT d.as_of_date, count(earlier.ticker) AS n_before, count(later.ticker) AS n_stayed
  FROM days d
  LEFT JOIN constituents_on earlier ON earlier.as_of_date = previous
  LEFT JOIN constituents_on later
    ON later.as_of_date = d.as_of_date AND later.ticker = earlier.ticker
  GROUP BY ALL
)
SELECT as_of_date, count(ticker) AS n_members, count(bar) AS n_priced,
       count(*) FILTER (as_of_date - bar <= 10) AS n_fresh, count(cik) AS n_mapped,
       count(*) FILTER (has_filing) AS n_with_filing,
       count(ticker) - n_stayed AS n_joined, n_before - n_stayed AS n_left
FROM stayed LEFT JOIN members USING (as_of_date)
GROUP BY as_of_date, n_before, n_stayed
