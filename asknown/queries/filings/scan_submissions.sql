WITH picked AS (
  SELECT path,
         [nullif(cells[list_position(names, n)], '')
          FOR n IN ['adsh', 'cik', 'name', 'form', 'period', 'filed', 'prevrpt']] AS text,
         [CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN trim(t) END
          FOR t IN text] AS digits
  FROM file_cells
  WHERE is_row AND path LIKE '%/sub.txt'
    AND list_has_all(names, ['adsh', 'cik', 'name', 'form', 'period', 'filed', 'prevrpt'])
)
SELECT path, text[1] AS adsh, try_cast(digits[2] AS BIGINT) AS cik, text[3] AS name,
       text[4] AS form, try_cast(digits[5] AS BIGINT) AS period,
       try_cast(digits[6] AS BIGINT) AS filed, try_cast(digits[7] AS TINYINT) AS prevrpt
FROM picked
