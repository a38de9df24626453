WITH flows AS (
  SELECT *, false AS is_strict FROM ttm UNION ALL SELECT *, true FROM ttm_strict
)
SELECT is_strict, cik, filed_date,
       CASE WHEN bool_or(tag = 'Revenues') THEN max(ttm) FILTER (tag = 'Revenues')
            ELSE max(ttm) FILTER (tag = 'RevenueFromContractWithCustomerExcludingAssessedTax') END
         AS revenue_ttm,
       max(ttm) FILTER (tag = 'NetIncomeLoss') AS net_income_ttm,
       max(ttm) FILTER (tag = 'EarningsPerShareBasic') AS eps_basic_ttm,
       max(ttm) FILTER (tag = 'EarningsPerShareDiluted') AS eps_diluted_ttm,
       max(ttm) FILTER (tag = 'OperatingIncomeLoss') AS operating_income_ttm,
       max(ttm) FILTER (tag = 'NetCashProvidedByUsedInOperatingActivities')
         AS operating_cash_flow_ttm,
       max(ttm) FILTER (tag = 'PaymentsToAcquirePropertyPlantAndEquipment') AS capex_ttm,
       operating_cash_flow_ttm - abs(capex_ttm) AS free_cash_flow_ttm
FROM flows
GROUP BY is_strict, cik, filed_date
