SELECT date AS as_of_date, ticker
FROM (SELECT DISTINCT date FROM clean_bars)
JOIN membership_timeline ON entry_date <= date AND date < coalesce(exit_date, DATE 'infinity')
