WITH named AS (
  SELECT ticker_added AS ticker, NULL AS cik, name_added AS name FROM normalize_changes
  UNION SELECT ticker_removed, NULL, name_removed FROM normalize_changes
  UNION SELECT NULL, cik, name FROM filing_subs
), worded AS (
  SELECT ticker, cik,
         nullif([word FOR word IN regexp_extract_all(upper(name), '[\pL\pN]+')
                 IF word NOT IN ('INC', 'CORP', 'CO', 'LTD', 'HOLDINGS', 'GROUP')], []) AS words
  FROM named
)
SELECT m.ticker, count(DISTINCT filer.cik) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN min(filer.cik) END AS cik
FROM (SELECT ticker FROM membership_timeline EXCEPT SELECT ticker FROM ticker_map) m
LEFT JOIN worded member ON member.ticker = m.ticker
LEFT JOIN worded filer ON filer.words = member.words
GROUP BY m.ticker
