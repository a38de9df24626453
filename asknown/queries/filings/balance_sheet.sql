SELECT f.adsh, f.cik, f.filed_date,
       max(value) FILTER (tag = 'Assets') AS total_assets,
       max(value) FILTER (tag = 'Liabilities') AS total_liabilities,
       max(value) FILTER (tag = 'StockholdersEquity') AS stockholders_equity,
       max(value) FILTER (tag = 'CashAndCashEquivalentsAtCarryingValue') AS cash_and_equivalents,
       coalesce(max(value) FILTER (tag = 'LongTermDebtNoncurrent' AND value <> 0),
                max(value) FILTER (tag = 'LongTermDebt')) AS long_term_debt
FROM distinct_filings f LEFT JOIN filing_values v ON v.adsh = f.adsh AND qtrs = 0
GROUP BY ALL
