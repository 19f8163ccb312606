WITH closes AS (
  SELECT ticker, trade_date, min(close) AS close FROM stored_prices
  WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL HAVING min(close) = max(close)
), returns AS (
  SELECT ticker, trade_date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS r FROM closes
), days AS (
  SELECT ticker, trade_date, r, (sum(r) OVER (PARTITION BY trade_date) - r) / (count(*) OVER (PARTITION BY trade_date) - 1) AS m
  FROM returns WHERE r IS NOT NULL QUALIFY count(*) OVER (PARTITION BY trade_date) > 1
), numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS k FROM days
), anchors AS (
  SELECT ticker, event_date, min(trade_date) AS anchor_date, min(k) AS spot
  FROM numbered JOIN (SELECT DISTINCT event_date FROM policy_events) ON trade_date >= event_date GROUP BY ALL
), fits AS (
  SELECT ticker, event_date, any_value(anchor_date) AS anchor_date, any_value(spot) AS spot, regr_slope(r, m) AS beta, regr_intercept(r, m) AS alpha,
    sqrt(greatest(0, regr_syy(r, m) - regr_slope(r, m) * regr_sxy(r, m)) / 118) AS s
  FROM anchors JOIN numbered USING (ticker) WHERE k BETWEEN spot - 125 AND spot - 6
  GROUP BY ticker, event_date HAVING count(*) = 120 AND min(m) < max(m)
)
SELECT ticker, event_date, any_value(anchor_date) AS anchor_date, any_value(beta) AS beta, 100 * sum(r - alpha - beta * m) AS abnormal_return,
  CASE WHEN any_value(s) >= 1e-9 THEN sum(r - alpha - beta * m) / (any_value(s) * sqrt(11)) END AS t_stat
FROM fits JOIN numbered USING (ticker) WHERE k BETWEEN spot - 5 AND spot + 5
GROUP BY ticker, event_date HAVING count(*) = 11
