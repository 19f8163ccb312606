SELECT ticker, metric, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT ticker, metric, period_start, period_end, count(*) AS n FROM stored_financials
  WHERE metric IN ('Revenue', 'NetIncomeLoss')
  GROUP BY ticker, metric, period_start, period_end HAVING count(*) > 1)
GROUP BY ticker, metric
