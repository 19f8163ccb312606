WITH r AS (
  SELECT ticker, period_end, amount,
         lag(amount) OVER (PARTITION BY ticker ORDER BY period_end, period_start, amount NULLS FIRST) AS prior
  FROM stored_financials WHERE metric = 'Revenue')
SELECT ticker, period_end,
       round(CAST(amount - prior AS DOUBLE) * 100 / NULLIF(CAST(prior AS DOUBLE), 0), 2) + 0.0 AS growth_pct
FROM r WHERE prior IS NOT NULL
ORDER BY period_end DESC
