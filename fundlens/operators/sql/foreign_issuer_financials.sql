WITH entries AS (
  SELECT *, TRY_CAST(period_start AS DATE) AS s, TRY_CAST(period_end AS DATE) AS e,
    CASE WHEN taxonomy = 'us-gaap' THEN CASE tag WHEN 'Revenues' THEN 0 WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'RegulatedAndUnregulatedOperatingRevenue' THEN 2 WHEN 'SalesRevenueGoodsNet' THEN 3 WHEN 'SalesRevenueNet' THEN 4 WHEN 'NetIncomeLoss' THEN 5 END
      WHEN taxonomy = 'ifrs-full' THEN CASE tag WHEN 'Revenue' THEN 6 WHEN 'ProfitLoss' THEN 7 END END AS priority
  FROM fact_entries WHERE form = '20-F'
)
SELECT cik, if(priority IN (5, 7), 'NetIncomeLoss', 'Revenue') AS metric, unit AS currency, s AS period_start, e AS period_end, val AS amount, fy AS fiscal_year_filed
FROM entries WHERE priority IS NOT NULL AND e - s > 300 AND year(e) = fy
QUALIFY row_number() OVER (PARTITION BY cik, metric, unit, s, e ORDER BY priority, seq) = 1
