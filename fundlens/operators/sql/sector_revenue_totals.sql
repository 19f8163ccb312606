SELECT c.sector, CAST(year(f.period_end) AS INTEGER) AS year,
       CAST(sum(CASE WHEN f.metric = 'Revenue' THEN f.amount END) AS BIGINT) AS revenue,
       CAST(sum(CASE WHEN f.metric = 'NetIncomeLoss' THEN f.amount END) AS BIGINT) AS net_income,
       count(DISTINCT f.ticker) AS n_tickers
FROM stored_financials f JOIN companies c ON f.ticker = c.ticker
GROUP BY c.sector, year(f.period_end)
