SELECT Ticker AS ticker, CAST(Date AS DATE) AS trade_date, count(*) AS n_fetches,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT (Open, High, Low, Close, Volume)) = 1 AS values_agree
FROM price_bars GROUP BY Ticker, CAST(Date AS DATE) HAVING count(*) > 1
