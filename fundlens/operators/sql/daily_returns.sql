WITH d AS (SELECT DISTINCT ticker, trade_date, close FROM stored_prices),
s AS (SELECT ticker, trade_date, any_value(close) AS close FROM d GROUP BY ticker, trade_date HAVING count(*) = 1),
l AS (SELECT ticker, trade_date, close,
             lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn
      FROM s)
SELECT ticker, trade_date, round((close - prev) * 100 / NULLIF(prev, 0), 2) + 0.0 AS pct_return
FROM l WHERE rn > 1
