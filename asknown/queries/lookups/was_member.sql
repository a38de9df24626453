SELECT * FROM probes p
WHERE EXISTS (SELECT 1 FROM membership_timeline m WHERE m.ticker = p.ticker
              AND entry_date <= as_of_date AND coalesce(exit_date > as_of_date, true))
