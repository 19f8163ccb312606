WITH best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
u AS (SELECT DISTINCT ticker FROM universe)
SELECT u.ticker,
       EXISTS (SELECT 1 FROM best WHERE best.ticker = upper(u.ticker)) AS has_cik,
       EXISTS (SELECT 1 FROM stored_prices p WHERE p.ticker = u.ticker) AS has_prices,
       EXISTS (SELECT 1 FROM stored_financials f WHERE f.ticker = u.ticker) AS has_financials,
       EXISTS (SELECT 1 FROM companies c WHERE c.ticker = u.ticker) AS has_profile
FROM u
