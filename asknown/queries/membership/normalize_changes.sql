WITH trimmed AS (
  SELECT *, [regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
             FOR cell IN [date_text, upper(ticker_added), upper(ticker_removed)]] AS cells
  FROM index_changes
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') THEN try_cast(cells[1] AS DATE)
              WHEN regexp_full_match(cells[1], '[A-Za-z]+ \d\d?, \d{4}')
              THEN try_strptime(cells[1], '%B %d, %Y')::DATE END AS date,
         [CASE WHEN cell NOT IN ('NAN', 'NONE', 'N/A')
               THEN nullif(regexp_extract(cell, '^[A-Z][A-Z0-9.-]*'), '') END
          FOR cell IN cells] AS tickers
  FROM trimmed
)
SELECT seq, date, tickers[2] AS ticker_added, name_added, tickers[3] AS ticker_removed, name_removed
FROM parsed
WHERE year(date) >= 1
