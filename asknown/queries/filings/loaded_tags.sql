-- The US GAAP concepts loaded by default.
SELECT unnest([
  'Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'GrossProfit',
  'OperatingIncomeLoss', 'NetIncomeLoss', 'NetIncomeLossAvailableToCommonStockholdersBasic',
  'EarningsPerShareBasic', 'EarningsPerShareDiluted',
  'WeightedAverageNumberOfSharesOutstandingBasic',
  'WeightedAverageNumberOfDilutedSharesOutstanding',
  'Assets', 'AssetsCurrent', 'CashAndCashEquivalentsAtCarryingValue', 'ShortTermInvestments',
  'AccountsReceivableNetCurrent', 'InventoryNet', 'AssetsNoncurrent',
  'PropertyPlantAndEquipmentNet', 'Goodwill', 'IntangibleAssetsNetExcludingGoodwill',
  'Liabilities', 'LiabilitiesCurrent', 'AccountsPayableCurrent', 'LongTermDebt',
  'LongTermDebtNoncurrent', 'StockholdersEquity', 'RetainedEarningsAccumulatedDeficit',
  'NetCashProvidedByUsedInOperatingActivities', 'NetCashProvidedByUsedInInvestingActivities',
  'NetCashProvidedByUsedInFinancingActivities', 'DepreciationDepletionAndAmortization',
  'PaymentsToAcquirePropertyPlantAndEquipment',
  'CommonStockSharesOutstanding', 'CommonStockSharesIssued'
]) AS tag
