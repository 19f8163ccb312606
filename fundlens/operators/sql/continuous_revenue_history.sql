WITH entries AS (
  SELECT *, TRY_CAST(period_start AS DATE) AS s, TRY_CAST(period_end AS DATE) AS e, CASE tag WHEN 'Revenues' THEN 0 WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'RegulatedAndUnregulatedOperatingRevenue' THEN 2 WHEN 'SalesRevenueGoodsNet' THEN 3 WHEN 'SalesRevenueNet' THEN 4 WHEN 'NetIncomeLoss' THEN 5 END AS priority
  FROM fact_entries WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND contains(tag, 'Revenue')
), annual AS (SELECT *, year(e) AS y FROM entries WHERE form = '10-K' AND e - s > 300 AND year(e) = fy
), span AS (SELECT cik, unnest(range(min(y), max(y) + 1)) AS y FROM annual GROUP BY cik
), best AS (
  SELECT * FROM annual WHERE priority IS NOT NULL QUALIFY row_number() OVER (PARTITION BY cik, y ORDER BY priority, seq) = 1
), others AS (
  SELECT cik, y, string_agg(DISTINCT tag, ',' ORDER BY tag) AS tags FROM annual WHERE priority IS NULL GROUP BY ALL
)
SELECT r.ticker, y::INT AS year, CASE WHEN best.tag IS NOT NULL THEN 'reported' WHEN tags IS NOT NULL THEN 'unmapped' ELSE 'gap' END AS status,
  best.tag, best.s AS period_start, best.e AS period_end, best.val AS amount, tags AS unmapped_tags
FROM span LEFT JOIN best USING (cik, y) LEFT JOIN others USING (cik, y) JOIN (SELECT u.ticker, arg_min(t.cik_str, t.ordinal) AS cik FROM (SELECT DISTINCT ticker FROM universe) u JOIN ticker_directory t ON t.ticker = upper(u.ticker) GROUP BY u.ticker) r USING (cik)
