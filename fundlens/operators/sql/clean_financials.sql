WITH best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
u AS (SELECT DISTINCT ticker FROM universe),
r AS (SELECT u.ticker, best.cik FROM u JOIN best ON upper(u.ticker) = best.ticker),
p AS (
  SELECT cik, tag, seq, val, fy, form,
         CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
         CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end
  FROM fact_entries
  WHERE taxonomy = 'us-gaap' AND unit = 'USD'
    AND tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax',
                'RegulatedAndUnregulatedOperatingRevenue', 'SalesRevenueGoodsNet', 'SalesRevenueNet', 'NetIncomeLoss')),
ext AS (
SELECT r.ticker, p.tag, p.seq, p.period_start, p.period_end, p.val, p.fy AS fy_filed_in, p.form,
       CAST(datediff('day', p.period_start, p.period_end) AS INTEGER) AS duration_days
FROM p JOIN r ON p.cik = r.cik
WHERE p.form = '10-K' AND p.period_start IS NOT NULL AND p.period_end IS NOT NULL
  AND datediff('day', p.period_start, p.period_end) > 300 AND year(p.period_end) = p.fy
),
m(tag, metric, priority) AS (VALUES
  ('Revenues', 'Revenue', 0),
  ('RevenueFromContractWithCustomerExcludingAssessedTax', 'Revenue', 1),
  ('RegulatedAndUnregulatedOperatingRevenue', 'Revenue', 2),
  ('SalesRevenueGoodsNet', 'Revenue', 3),
  ('SalesRevenueNet', 'Revenue', 4),
  ('NetIncomeLoss', 'NetIncomeLoss', 5)),
ranked AS (
  SELECT ext.*, m.metric, m.priority,
         row_number() OVER (PARTITION BY ext.ticker, m.metric, ext.period_start, ext.period_end
                            ORDER BY m.priority, ext.seq) AS rn
  FROM ext JOIN m ON ext.tag = m.tag)
SELECT ticker, metric, period_start, period_end, CAST(round(val) AS BIGINT) AS amount,
       fy_filed_in AS fiscal_year_filed, form
FROM ranked WHERE rn = 1
