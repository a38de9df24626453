SELECT cik, filed_date, tag,
       CASE WHEN has_year THEN 'annual' WHEN n_quarters = 4 THEN 'quarters' ELSE 'none' END
         AS basis,
       CASE basis WHEN 'annual' THEN year_value WHEN 'quarters' THEN total END AS ttm
FROM ttm_ingredients
