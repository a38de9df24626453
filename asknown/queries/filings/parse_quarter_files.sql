SELECT s.path[:-9] AS folder, s.adsh, cik, name,
       CASE WHEN filed BETWEEN 10000000 AND 99999999
            THEN try_strptime(filed::VARCHAR, '%Y%m%d')::DATE END AS filed_date,
       CASE WHEN period BETWEEN 10000000 AND 99999999
            THEN try_strptime(period::VARCHAR, '%Y%m%d')::DATE END AS period_date,
       form, form LIKE '%/A' AS is_amendment, tag, qtrs, uom, value,
       CASE WHEN ddate BETWEEN 10000000 AND 99999999
            THEN try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE END AS fact_date,
       string_split(s.path, '/')[-2] AS quarter
FROM scan_submissions s
JOIN scan_numeric_facts n ON n.adsh = s.adsh AND n.path[:-9] = s.path[:-9]
JOIN loaded_tags USING (tag)
WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A') AND NOT starts_with(quarter, '_')
