-- The flows that are summed over twelve months.
SELECT unnest([
  'Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'NetIncomeLoss',
  'EarningsPerShareBasic', 'EarningsPerShareDiluted', 'OperatingIncomeLoss',
  'NetCashProvidedByUsedInOperatingActivities', 'PaymentsToAcquirePropertyPlantAndEquipment'
]) AS tag
