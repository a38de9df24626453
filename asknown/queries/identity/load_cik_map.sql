WITH objects AS (
  SELECT doc_id, fetched_on, json_extract(try_cast(body AS JSON), '$.*') AS members
  FROM fetched_docs
  WHERE kind = 'company_map'
), listed AS (
  SELECT doc_id, (generate_subscripts(members, 1) - 1)::INT AS position, fetched_on,
         unnest(members) AS member
  FROM objects
)
SELECT doc_id, position, fetched_on, try_cast(member ->> 'cik_str' AS BIGINT) AS cik,
       member ->> 'ticker' AS ticker, member ->> 'title' AS title
FROM listed
WHERE regexp_full_match((member -> 'cik_str')::VARCHAR, '-?\d+(\.0)?|"\d+"') AND cik IS NOT NULL
