SELECT ticker, count(*) AS n_spells, min(entry_date) AS first_entry_date,
       max(exit_date) AS last_exit_date, count(exit_date) < count(*) AS still_member
FROM membership_timeline
GROUP BY ticker
