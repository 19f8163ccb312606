WITH b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stored_prices),
rev AS (
  SELECT ticker, period_end, amount,
         lag(amount) OVER (PARTITION BY ticker ORDER BY period_end, period_start, amount NULLS FIRST) AS prior
  FROM stored_financials WHERE metric = 'Revenue'),
latest AS (
  SELECT ticker, max(period_end) AS latest_end FROM stored_financials, b
  WHERE metric = 'Revenue' AND period_end BETWEEN b.lo AND b.hi GROUP BY ticker)
SELECT rev.ticker, c.sector, rev.amount AS revenue_amt,
       round(CAST(i.amount AS DOUBLE) * 100 / NULLIF(CAST(rev.amount AS DOUBLE), 0), 2) + 0.0 AS net_margin_pct,
       round(CAST(rev.amount - rev.prior AS DOUBLE) * 100 / NULLIF(CAST(rev.prior AS DOUBLE), 0), 2) + 0.0 AS revenue_growth_pct
FROM rev
JOIN latest l ON rev.ticker = l.ticker AND rev.period_end = l.latest_end
JOIN stored_financials i ON i.ticker = rev.ticker AND i.period_end = rev.period_end AND i.metric = 'NetIncomeLoss'
JOIN companies c ON c.ticker = rev.ticker
ORDER BY revenue_growth_pct DESC NULLS LAST
