SELECT as_of_date, ticker, entry_date
FROM rebalance_dates
JOIN membership_timeline ON entry_date <= as_of_date AND coalesce(exit_date > as_of_date, true)
