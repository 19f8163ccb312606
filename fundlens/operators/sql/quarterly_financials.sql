WITH entries AS (
  SELECT *, TRY_CAST(period_start AS DATE) AS s, TRY_CAST(period_end AS DATE) AS e, CASE tag WHEN 'Revenues' THEN 0 WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'RegulatedAndUnregulatedOperatingRevenue' THEN 2 WHEN 'SalesRevenueGoodsNet' THEN 3 WHEN 'SalesRevenueNet' THEN 4 WHEN 'NetIncomeLoss' THEN 5 END AS priority
  FROM fact_entries WHERE taxonomy = 'us-gaap' AND unit = 'USD'
), mapped AS (
  SELECT *, if(priority = 5, 'NetIncomeLoss', 'Revenue') AS metric FROM entries WHERE priority IS NOT NULL
), own AS (
  SELECT * FROM mapped WHERE form = '10-Q' AND e - s BETWEEN 80 AND 100
  QUALIFY row_number() OVER (PARTITION BY cik, metric, accn ORDER BY e DESC, priority, seq) = 1
), quarters AS (
  SELECT * FROM own WHERE fy IS NOT NULL AND fp IN ('Q1', 'Q2', 'Q3')
  QUALIFY row_number() OVER (PARTITION BY cik, metric, fy, fp ORDER BY filed, accn) = 1
), years AS (
  SELECT * FROM mapped WHERE form = '10-K' AND e - s > 300 AND year(e) = fy
  QUALIFY row_number() OVER (PARTITION BY cik, metric, fy ORDER BY e DESC, priority, seq) = 1
), lasts AS (
  SELECT y.cik, y.metric, y.fy, 'Q4' AS fp, q3.e + 1 AS s, y.e, y.val - q1.val - q2.val - q3.val AS val
  FROM years y
  JOIN quarters q1 ON q1.fp = 'Q1' AND (q1.cik, q1.metric, q1.fy) = (y.cik, y.metric, y.fy)
  JOIN quarters q2 ON q2.fp = 'Q2' AND (q2.cik, q2.metric, q2.fy) = (y.cik, y.metric, y.fy)
  JOIN quarters q3 ON q3.fp = 'Q3' AND (q3.cik, q3.metric, q3.fy) = (y.cik, y.metric, y.fy)
  WHERE y.e - q3.e BETWEEN 80 AND 100
)
SELECT r.ticker, metric, fy, fp, s AS period_start, e AS period_end, val AS amount
FROM (SELECT cik, metric, fy, fp, s, e, val FROM quarters UNION ALL SELECT * FROM lasts) JOIN (SELECT u.ticker, arg_min(t.cik_str, t.ordinal) AS cik FROM (SELECT DISTINCT ticker FROM universe) u JOIN ticker_directory t ON t.ticker = upper(u.ticker) GROUP BY u.ticker) r USING (cik)
