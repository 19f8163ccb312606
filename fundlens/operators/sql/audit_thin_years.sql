SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days
FROM stored_prices GROUP BY ticker, year(trade_date) HAVING count(*) < 200
