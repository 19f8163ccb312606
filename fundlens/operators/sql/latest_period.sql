WITH b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stored_prices)
SELECT ticker, max(period_end) AS latest_end FROM stored_financials, b
WHERE metric = 'Revenue' AND period_end BETWEEN b.lo AND b.hi
GROUP BY ticker
