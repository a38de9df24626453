WITH items AS (
  SELECT regexp_replace(date_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS day,
         regexp_replace(upper(unnest(string_split(tickers, ','))),
                        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS item
  FROM member_lists
)
SELECT DISTINCT try_cast(day AS DATE) AS list_date,
                regexp_extract(item, '^[A-Z][A-Z0-9.-]*') AS ticker
FROM items
WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND year(list_date) >= 1
  AND item NOT IN ('NAN', 'NONE', 'N/A') AND ticker <> ''
