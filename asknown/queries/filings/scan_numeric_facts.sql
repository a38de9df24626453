WITH picked AS (
  SELECT path,
         [nullif(cells[list_position(names, n)], '')
          FOR n IN ['adsh', 'tag', 'ddate', 'qtrs', 'uom', 'value']] AS text,
         [CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN trim(t) END
          FOR t IN text] AS digits
  FROM file_cells
  WHERE is_row AND path LIKE '%/num.txt'
    AND list_has_all(names, ['adsh', 'tag', 'ddate', 'qtrs', 'uom', 'value'])
)
SELECT path, text[1] AS adsh, text[2] AS tag, try_cast(digits[3] AS BIGINT) AS ddate,
       try_cast(digits[4] AS TINYINT) AS qtrs, text[5] AS uom,
       CASE WHEN regexp_full_match(text[6], '[ 0-9.eE+-]+')
                 AND isfinite(try_cast(text[6] AS DOUBLE))
            THEN try_cast(text[6] AS DOUBLE) END AS value
FROM picked
