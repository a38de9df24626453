SELECT tag, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM filing_nums ANTI JOIN loaded_tags USING (tag)
GROUP BY tag
QUALIFY approx_rows * 200 >= total_rows
