SELECT cik, filed_date, tag,
       bool_or(qtrs = 4) AS has_year,
       max(period_date) FILTER (qtrs = 4) AS year_end,
       max(value) FILTER (qtrs = 4) AS year_value,
       count(*) FILTER (qtrs = 1) AS n_quarters,
       count(value) FILTER (qtrs = 1 AND period_date IS NOT NULL) AS n_complete,
       min(period_date) FILTER (qtrs = 1) AS first_end,
       max(period_date) FILTER (qtrs = 1) AS last_end,
       sum(value ORDER BY recency) FILTER (qtrs = 1) AS exact_total,
       CASE WHEN abs(exact_total) > 1e-9 THEN exact_total ELSE 0 END AS total
FROM recent_periods
GROUP BY cik, filed_date, tag
