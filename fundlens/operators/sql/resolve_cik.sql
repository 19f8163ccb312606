WITH best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
u AS (SELECT DISTINCT ticker FROM universe)
SELECT u.ticker, best.cik, CASE WHEN best.cik IS NOT NULL THEN lpad(CAST(best.cik AS VARCHAR), 10, '0') END AS cik_padded
FROM u LEFT JOIN best ON upper(u.ticker) = best.ticker
