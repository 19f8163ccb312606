SELECT u.ticker,
       coalesce(CAST(max(p.trade_date) + INTERVAL 1 DAY AS DATE), DATE '1990-01-01') AS range_start,
       DATE '2025-01-06' AS range_end
FROM (SELECT DISTINCT ticker FROM universe) u LEFT JOIN stored_prices p ON p.ticker = u.ticker
GROUP BY u.ticker
