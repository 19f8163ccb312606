SELECT Ticker AS ticker, CAST(min(Date) AS DATE) AS first_date FROM price_bars
WHERE CAST(Date AS DATE) >= DATE '1990-01-01' AND CAST(Date AS DATE) < DATE '2020-01-01'
GROUP BY Ticker
