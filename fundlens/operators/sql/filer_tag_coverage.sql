WITH best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
u AS (SELECT DISTINCT ticker FROM universe),
r AS (SELECT u.ticker, best.cik FROM u JOIN best ON upper(u.ticker) = best.ticker),
p AS (
  SELECT cik, tag, fy, form,
         CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
         CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end
  FROM fact_entries
  WHERE taxonomy = 'us-gaap' AND unit = 'USD'
    AND tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax',
                'RegulatedAndUnregulatedOperatingRevenue', 'SalesRevenueGoodsNet', 'SalesRevenueNet', 'NetIncomeLoss')),
x AS (
  SELECT r.ticker, p.tag, p.fy
  FROM p JOIN r ON p.cik = r.cik
  WHERE p.form = '10-K' AND p.period_start IS NOT NULL AND p.period_end IS NOT NULL
    AND datediff('day', p.period_start, p.period_end) > 300 AND year(p.period_end) = p.fy),
-- Keep-first order of the revenue tags.
rank(tag, prio) AS (VALUES ('Revenues', 0), ('RevenueFromContractWithCustomerExcludingAssessedTax', 1),
  ('RegulatedAndUnregulatedOperatingRevenue', 2), ('SalesRevenueGoodsNet', 3), ('SalesRevenueNet', 4))
SELECT x.ticker, x.fy AS fiscal_year, count(*) AS annual_rows,
       string_agg(DISTINCT x.tag, ',' ORDER BY x.tag) AS tags,
       arg_min(rank.tag, rank.prio) AS revenue_tag,
       bool_or(x.tag = 'NetIncomeLoss') AS has_net_income
FROM x LEFT JOIN rank ON rank.tag = x.tag
GROUP BY x.ticker, x.fy
