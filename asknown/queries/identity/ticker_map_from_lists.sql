SELECT row_number() OVER (ORDER BY fetched_on DESC, doc_id, position) AS seq, cik, ticker, title
FROM load_cik_map
