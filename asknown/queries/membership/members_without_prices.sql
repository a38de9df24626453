SELECT * FROM ever_members ANTI JOIN clean_bars USING (ticker)
