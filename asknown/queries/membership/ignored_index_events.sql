SELECT *, CASE WHEN action = 'add' THEN 'already_member'
               WHEN bool_or(action = 'add') OVER w THEN 'already_removed'
               ELSE 'never_added' END AS reason
FROM index_events
WINDOW w AS (PARTITION BY ticker ORDER BY date, seq, action)
QUALIFY action = lag(action, 1, 'remove') OVER w
