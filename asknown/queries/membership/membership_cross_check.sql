WITH logged AS (
  SELECT list_date, ticker
  FROM (SELECT DISTINCT list_date FROM scan_constituent_snapshots)
  JOIN membership_timeline ON entry_date <= list_date AND coalesce(exit_date > list_date, true)
), one_sided AS (
  SELECT *, 'list_only' AS side FROM (FROM scan_constituent_snapshots EXCEPT FROM logged)
  UNION ALL
  SELECT *, 'log_only' FROM (FROM logged EXCEPT FROM scan_constituent_snapshots)
)
SELECT *, ticker IN (SELECT ticker FROM membership_timeline) AS ever_in_log FROM one_sided
