WITH files AS (
  SELECT path, names,
         CASE WHEN path LIKE '%/sub.txt'
              THEN ['adsh', 'cik', 'name', 'form', 'period', 'filed', 'prevrpt']
              ELSE ['adsh', 'tag', 'ddate', 'qtrs', 'uom', 'value'] END AS needed,
         count(*) FILTER (is_row) AS n_lines,
         count(*) FILTER (is_row AND len(cells) < len(names)) AS n_short,
         count(*) FILTER (is_row AND len(cells) > len(names)) AS n_long
  FROM file_cells
  WHERE path LIKE '%/sub.txt' OR path LIKE '%/num.txt'
  GROUP BY path, names
), placed AS (
  SELECT *, [list_position(names, n) FOR n IN needed IF list_contains(names, n)] AS places
  FROM files
)
SELECT path, len(names)::INT AS n_columns,
       coalesce(array_to_string(list_sort([n FOR n IN needed IF NOT list_contains(names, n)]), ','),
                '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
         [n FOR n IN names IF NOT list_contains(needed, n)])), ','), '') AS extra_columns,
       places <> list_sort(places) AS reordered, n_lines, n_short, n_long
FROM placed
