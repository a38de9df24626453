WITH grouped AS (
  SELECT as_of_date, growth, entry_date IS NOT NULL AS was_member,
         ticker IN (SELECT ticker FROM membership_timeline WHERE exit_date IS NULL) AS survives
  FROM forward_returns LEFT JOIN constituents_on USING (as_of_date, ticker)
)
SELECT as_of_date, count(*) FILTER (was_member) AS n_true,
       count(*) FILTER (survives) AS n_survivors,
       avg(growth) FILTER (was_member) AS true_growth,
       avg(growth) FILTER (survives) AS survivor_growth, survivor_growth / true_growth AS bias
FROM rebalance_dates LEFT JOIN grouped USING (as_of_date)
WHERE as_of_date < (SELECT max(as_of_date) FROM rebalance_dates)
GROUP BY as_of_date
