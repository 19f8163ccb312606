SELECT u.ticker, max(p.trade_date) AS last_date
FROM (SELECT DISTINCT ticker FROM universe) u LEFT JOIN stored_prices p ON p.ticker = u.ticker
GROUP BY u.ticker
