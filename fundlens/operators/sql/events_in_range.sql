WITH b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stored_prices)
SELECT event_date, description FROM policy_events, b WHERE event_date BETWEEN b.lo AND b.hi
