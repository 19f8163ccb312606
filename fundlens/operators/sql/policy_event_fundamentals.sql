WITH figures AS (
  SELECT ticker, metric, period_start, period_end, amount FROM stored_financials
  WHERE metric IN ('Revenue', 'NetIncomeLoss') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, metric, period_end ORDER BY period_start, amount DESC) = 1
), years AS (
  SELECT r.*, n.amount AS income FROM figures r LEFT JOIN figures n
  ON n.metric = 'NetIncomeLoss' AND n.ticker = r.ticker AND n.period_end = r.period_end WHERE r.metric = 'Revenue'
), ev AS (SELECT DISTINCT event_date FROM policy_events
), b AS (
  SELECT * FROM ev JOIN years ON period_end < event_date
  QUALIFY row_number() OVER (PARTITION BY ticker, event_date ORDER BY period_end DESC) = 1
), a AS (
  SELECT * FROM ev JOIN years ON period_start >= event_date
  QUALIFY row_number() OVER (PARTITION BY ticker, event_date ORDER BY period_end) = 1
)
SELECT ticker, event_date, b.period_end AS end_before, a.period_end AS end_after, b.amount AS revenue_before, a.amount AS revenue_after,
  round((a.amount - b.amount) * 100.0::DOUBLE / nullif(b.amount, 0), 2) AS revenue_change_pct,
  round(b.income * 100.0::DOUBLE / nullif(b.amount, 0), 2) AS margin_before_pct,
  round(a.income * 100.0::DOUBLE / nullif(a.amount, 0), 2) AS margin_after_pct
FROM b JOIN a USING (ticker, event_date)
