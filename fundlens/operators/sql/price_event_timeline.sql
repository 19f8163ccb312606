WITH b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stored_prices),
p AS (SELECT trade_date AS day, 'price' AS kind, ticker, close, CAST(NULL AS VARCHAR) AS description
      FROM stored_prices, b WHERE trade_date BETWEEN b.lo AND b.hi)
SELECT * FROM p
UNION ALL
SELECT event_date, 'event', NULL, NULL, description FROM policy_events, b
WHERE event_date BETWEEN b.lo AND b.hi AND EXISTS (SELECT 1 FROM p)
