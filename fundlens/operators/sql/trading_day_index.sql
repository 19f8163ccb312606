WITH n AS (SELECT ticker, trade_date, close, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close NULLS FIRST) AS INTEGER) AS day_num FROM stored_prices)
SELECT ticker, trade_date, close, day_num FROM n
