WITH m(tag, metric, priority) AS (VALUES
  ('Revenues', 'Revenue', 0),
  ('RevenueFromContractWithCustomerExcludingAssessedTax', 'Revenue', 1),
  ('RegulatedAndUnregulatedOperatingRevenue', 'Revenue', 2),
  ('SalesRevenueGoodsNet', 'Revenue', 3),
  ('SalesRevenueNet', 'Revenue', 4),
  ('NetIncomeLoss', 'NetIncomeLoss', 5)),
annual AS (
  SELECT f.cik, m.metric, m.priority, f.seq, f.val, f.fy AS year, CAST(try_strptime(f.period_end, '%Y-%m-%d') AS DATE) AS period_end
  FROM fact_entries f JOIN m USING (tag)
  WHERE f.taxonomy = 'us-gaap' AND f.unit = 'USD' AND f.form = '10-K' AND year(try_strptime(f.period_end, '%Y-%m-%d')) = f.fy
    AND datediff('day', try_strptime(f.period_start, '%Y-%m-%d'), try_strptime(f.period_end, '%Y-%m-%d')) > 300),
revenue AS (
  SELECT * FROM annual WHERE metric = 'Revenue'
  QUALIFY row_number() OVER (PARTITION BY cik, year ORDER BY period_end DESC, priority, seq) = 1),
income AS (
  SELECT * FROM annual WHERE metric = 'NetIncomeLoss'
  QUALIFY row_number() OVER (PARTITION BY cik, period_end ORDER BY seq) = 1),
joined AS (
  SELECT r.cik, r.year, r.val AS revenue, i.val AS income, lag(r.val) OVER (PARTITION BY r.cik ORDER BY r.year) AS prior
  FROM revenue r LEFT JOIN income i ON i.cik = r.cik AND i.period_end = r.period_end),
filers AS (
  SELECT cik, year, round((revenue - prior) * 100 / nullif(prior, 0), 2) AS growth, round(income * 100 / nullif(revenue, 0), 2) AS margin FROM joined),
best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker)
SELECT u.ticker, f.year, f.growth AS growth_pct,
  CASE WHEN f.growth IS NOT NULL THEN (SELECT count(*) FILTER (o.growth < f.growth) / count(o.growth) FROM filers o WHERE o.year = f.year) END AS growth_below,
  f.margin AS margin_pct,
  CASE WHEN f.margin IS NOT NULL THEN (SELECT count(*) FILTER (o.margin < f.margin) / count(o.margin) FROM filers o WHERE o.year = f.year) END AS margin_below
FROM (SELECT DISTINCT ticker FROM universe) u JOIN best b ON b.ticker = upper(u.ticker) JOIN filers f ON f.cik = b.cik
