WITH n AS (SELECT ticker, trade_date, volume,
                  CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close NULLS FIRST, volume NULLS FIRST) AS INTEGER) AS day_num
           FROM stored_prices WHERE ticker IS NOT NULL AND trade_date IS NOT NULL),
e AS (SELECT DISTINCT event_date FROM policy_events WHERE event_date IS NOT NULL),
t AS (SELECT DISTINCT ticker FROM n),
te AS (SELECT t.ticker, e.event_date FROM t, e),
a0 AS (SELECT te.ticker, te.event_date, n.trade_date AS anchor_date
       FROM te ASOF JOIN n ON te.ticker = n.ticker AND n.trade_date >= te.event_date),
anchor AS (SELECT a0.ticker, a0.event_date, a0.anchor_date, min(n.day_num) AS day_num
           FROM a0 JOIN n ON n.ticker = a0.ticker AND n.trade_date = a0.anchor_date
           GROUP BY a0.ticker, a0.event_date, a0.anchor_date),
s AS (
  SELECT a.ticker, a.event_date, a.anchor_date,
         count(*) FILTER (WHERE b.day_num < a.day_num) AS nb,
         count(*) FILTER (WHERE b.day_num >= a.day_num) AS na,
         avg(b.volume) FILTER (WHERE b.day_num < a.day_num) AS avg_volume_before,
         avg(b.volume) FILTER (WHERE b.day_num >= a.day_num) AS avg_volume_after
  FROM anchor a JOIN n b ON b.ticker = a.ticker AND b.day_num BETWEEN a.day_num - 5 AND a.day_num + 4
  GROUP BY a.ticker, a.event_date, a.anchor_date)
SELECT ticker, event_date, anchor_date, avg_volume_before, avg_volume_after,
       round(avg_volume_after / NULLIF(avg_volume_before, 0), 4) AS volume_ratio
FROM s WHERE nb = 5 AND na = 5
