SELECT adsh, cik, name,
       CASE WHEN filed BETWEEN 10000000 AND 99999999
            THEN try_strptime(filed::VARCHAR, '%Y%m%d')::DATE END AS filed_date,
       CASE WHEN period BETWEEN 10000000 AND 99999999
            THEN try_strptime(period::VARCHAR, '%Y%m%d')::DATE END AS period_date,
       form, form LIKE '%/A' AS is_amendment, tag, qtrs, uom,
       CASE WHEN isfinite(value) THEN value END AS value,
       CASE WHEN ddate BETWEEN 10000000 AND 99999999
            THEN try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE END AS fact_date,
       quarter, segments
FROM filing_nums JOIN filing_subs USING (adsh, quarter) JOIN loaded_tags USING (tag)
WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A')
