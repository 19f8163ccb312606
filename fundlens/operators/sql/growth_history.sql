WITH b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stored_prices),
r AS (
  SELECT ticker, period_end, amount,
         lag(amount) OVER (PARTITION BY ticker ORDER BY period_end, period_start, amount NULLS FIRST) AS prior
  FROM stored_financials WHERE metric = 'Revenue')
SELECT ticker, period_end, CAST(year(period_end) AS INTEGER) AS year,
       round(CAST(amount - prior AS DOUBLE) * 100 / NULLIF(CAST(prior AS DOUBLE), 0), 2) + 0.0 AS growth_pct
FROM r, b WHERE prior IS NOT NULL AND period_end BETWEEN b.lo AND b.hi
ORDER BY ticker, period_end
