WITH r AS (
  SELECT ticker, period_end, amount,
         lag(amount) OVER (PARTITION BY ticker ORDER BY period_end, period_start, amount NULLS FIRST) AS prior
  FROM stored_financials WHERE metric = 'Revenue'),
g AS (SELECT ticker, round(CAST(amount - prior AS DOUBLE) * 100 / NULLIF(CAST(prior AS DOUBLE), 0), 2) AS v
      FROM r WHERE prior IS NOT NULL),
m AS (SELECT r.ticker, round(CAST(i.amount AS DOUBLE) * 100 / NULLIF(CAST(r.amount AS DOUBLE), 0), 2) AS v
      FROM stored_financials r JOIN stored_financials i ON r.ticker = i.ticker AND r.period_end = i.period_end
      WHERE r.metric = 'Revenue' AND i.metric = 'NetIncomeLoss')
SELECT (SELECT count(DISTINCT ticker) FROM stored_financials) AS n_companies,
       coalesce((SELECT ticker FROM g WHERE v IS NOT NULL ORDER BY v DESC, ticker LIMIT 1), 'N/A') AS top_growth,
       coalesce((SELECT ticker FROM m WHERE v IS NOT NULL ORDER BY v DESC, ticker LIMIT 1), 'N/A') AS top_margin,
       strftime(DATE '2025-01-06', '%b %d') AS refreshed_label
