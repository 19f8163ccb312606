SELECT ticker, trade_date, count(*) AS n_rows,
       count(DISTINCT (open, high, low, close, volume)) = 1 AS same_values
FROM stored_prices GROUP BY ticker, trade_date HAVING count(*) > 1
