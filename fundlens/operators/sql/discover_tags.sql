SELECT DISTINCT cik, tag,
       tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax',
               'RegulatedAndUnregulatedOperatingRevenue', 'SalesRevenueGoodsNet', 'SalesRevenueNet') AS is_mapped
FROM fact_entries WHERE taxonomy = 'us-gaap' AND contains(tag, 'Revenue')
