SELECT r.ticker, r.period_end,
       round(CAST(i.amount AS DOUBLE) * 100 / NULLIF(CAST(r.amount AS DOUBLE), 0), 2) + 0.0 AS margin_pct
FROM stored_financials r JOIN stored_financials i
  ON r.ticker = i.ticker AND r.period_end = i.period_end
WHERE r.metric = 'Revenue' AND i.metric = 'NetIncomeLoss'
ORDER BY r.period_end DESC
