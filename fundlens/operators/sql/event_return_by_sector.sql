WITH n AS (SELECT ticker, trade_date, close, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close NULLS FIRST) AS INTEGER) AS day_num FROM stored_prices),
e AS (SELECT DISTINCT event_date FROM policy_events),
t AS (SELECT DISTINCT ticker FROM stored_prices),
te AS (SELECT t.ticker, e.event_date FROM t, e),
a0 AS (SELECT te.ticker, te.event_date, n.trade_date AS anchor_date
       FROM te ASOF JOIN n ON te.ticker = n.ticker AND n.trade_date >= te.event_date),
anchor AS (SELECT a0.ticker, a0.event_date, a0.anchor_date, min(n.day_num) AS day_num
           FROM a0 JOIN n ON n.ticker = a0.ticker AND n.trade_date = a0.anchor_date
           GROUP BY a0.ticker, a0.event_date, a0.anchor_date),
w(n) AS (VALUES (5)),
r AS (
SELECT w.n AS wlen, a.ticker, a.event_date, a.anchor_date, b.close AS price_before, f.close AS price_after,
       round((f.close - b.close) * 100 / NULLIF(b.close, 0), 2) + 0.0 AS pct_return
FROM anchor a CROSS JOIN w
JOIN n b ON b.ticker = a.ticker AND b.day_num = a.day_num - w.n
JOIN n f ON f.ticker = a.ticker AND f.day_num = a.day_num + w.n
WHERE b.close IS NOT NULL AND f.close IS NOT NULL)
SELECT r.event_date, c.sector, count(*) AS n_tickers, avg(r.pct_return) AS avg_return
FROM r JOIN companies c ON c.ticker = r.ticker
GROUP BY r.event_date, c.sector
