WITH d AS (SELECT DISTINCT ticker, trade_date FROM stored_prices),
l AS (SELECT ticker, trade_date, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM d)
SELECT ticker, prev AS gap_start, trade_date AS gap_end, CAST(datediff('day', prev, trade_date) AS INTEGER) AS gap_days
FROM l WHERE prev IS NOT NULL AND datediff('day', prev, trade_date) > 5
