WITH cut AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS text, string_split(text, chr(9)) AS cells
  FROM filing_lines
)
SELECT path, body.line_no <> 1 AND body.text <> '' AS is_row, body.cells, head.cells AS names
FROM cut body JOIN cut head USING (path)
WHERE head.line_no = 1
