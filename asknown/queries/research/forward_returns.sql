SELECT * EXCLUDE (schedule) FROM holding_returns WHERE schedule = 'rebalance'
