SELECT cik, filed_date, tag,
       CASE WHEN n_complete = 4 AND last_end - first_end <= 300
                 AND (year_end IS NULL OR last_end > year_end) THEN 'quarters'
            WHEN has_year THEN 'annual' ELSE 'none' END AS basis,
       CASE basis WHEN 'annual' THEN year_value WHEN 'quarters' THEN total END AS ttm
FROM ttm_ingredients
