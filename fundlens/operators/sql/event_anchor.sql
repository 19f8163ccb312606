WITH n AS (SELECT ticker, trade_date, close, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close NULLS FIRST) AS INTEGER) AS day_num FROM stored_prices),
e AS (SELECT DISTINCT event_date FROM policy_events),
t AS (SELECT DISTINCT ticker FROM stored_prices),
te AS (SELECT t.ticker, e.event_date FROM t, e),
a0 AS (SELECT te.ticker, te.event_date, n.trade_date AS anchor_date
       FROM te ASOF JOIN n ON te.ticker = n.ticker AND n.trade_date >= te.event_date),
anchor AS (SELECT a0.ticker, a0.event_date, a0.anchor_date, min(n.day_num) AS day_num
           FROM a0 JOIN n ON n.ticker = a0.ticker AND n.trade_date = a0.anchor_date
           GROUP BY a0.ticker, a0.event_date, a0.anchor_date)
SELECT ticker, event_date, anchor_date, day_num FROM anchor
