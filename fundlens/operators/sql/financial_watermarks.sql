SELECT u.ticker, max(f.period_end) AS last_period_end
FROM (SELECT DISTINCT ticker FROM universe) u LEFT JOIN stored_financials f ON f.ticker = u.ticker
GROUP BY u.ticker
