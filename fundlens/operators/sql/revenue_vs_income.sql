WITH b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stored_prices)
SELECT ticker, period_end, CAST(year(period_end) AS INTEGER) AS year,
       CASE WHEN metric = 'NetIncomeLoss' THEN 'Net income' ELSE metric END AS metric, amount
FROM stored_financials, b
WHERE metric IN ('Revenue', 'NetIncomeLoss') AND period_end BETWEEN b.lo AND b.hi
ORDER BY ticker, period_end
