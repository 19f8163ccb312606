WITH closes AS (
  SELECT ticker, trade_date, min(close) AS close FROM stored_prices
  WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL HAVING min(close) = max(close)
), filers AS (
  SELECT c.ticker, arg_min(t.cik_str, t.ordinal) AS cik
  FROM (SELECT DISTINCT ticker FROM closes) c JOIN ticker_directory t ON t.ticker = upper(c.ticker) GROUP BY c.ticker
), entries AS (
  SELECT *, TRY_CAST(period_start AS DATE) AS s, TRY_CAST(period_end AS DATE) AS e, TRY_CAST(filed AS DATE) AS f, CASE tag WHEN 'Revenues' THEN 0 WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'RegulatedAndUnregulatedOperatingRevenue' THEN 2 WHEN 'SalesRevenueGoodsNet' THEN 3 WHEN 'SalesRevenueNet' THEN 4 WHEN 'NetIncomeLoss' THEN 5 END AS priority
  FROM fact_entries
), figures AS (
  SELECT cik, 'shares' AS figure, e, f, -datediff('day', DATE '1970-01-01', f) AS a, -seq AS b, val FROM entries
  WHERE taxonomy = 'dei' AND tag = 'EntityCommonStockSharesOutstanding' AND unit = 'shares'
  UNION ALL
  SELECT cik, if(priority = 5, 'income', 'revenue'), e, f, priority, seq, val FROM entries
  WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND priority IS NOT NULL AND form = '10-K' AND e - s > 300 AND year(e) = fy
), days AS (SELECT DISTINCT filers.ticker, cik, f FROM figures JOIN filers USING (cik)
), known AS (
  -- what was known after each filing day, by ranking all earlier entries anew
  SELECT d.ticker, d.f, g.figure, first(g.val ORDER BY g.e DESC, g.a, g.b) AS val
  FROM days d JOIN figures g ON g.cik = d.cik AND g.f <= d.f GROUP BY ALL
), wide AS (
  SELECT ticker, f, max(val) FILTER (figure = 'shares') AS shares, max(val) FILTER (figure = 'revenue') AS revenue,
    max(val) FILTER (figure = 'income') AS net_income
  FROM known GROUP BY ALL
)
SELECT c.ticker, c.trade_date, c.close, shares, revenue, net_income, c.close * shares AS market_cap,
  CASE WHEN revenue > 0 THEN c.close * shares / revenue END AS price_to_sales,
  CASE WHEN net_income > 0 THEN c.close * shares / net_income END AS price_to_earnings
FROM closes c ASOF LEFT JOIN wide w ON w.ticker = c.ticker AND w.f < c.trade_date
