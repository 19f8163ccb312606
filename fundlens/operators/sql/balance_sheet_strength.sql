WITH best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
entries AS (
  SELECT *, CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS ends, CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS starts
  FROM fact_entries WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form = '10-K'),
balances AS (
  SELECT cik, ends, tag, arg_min(val, seq) AS val FROM entries
  WHERE period_start IS NULL AND year(ends) = fy
    AND tag IN ('Assets', 'Liabilities', 'StockholdersEquity', 'CashAndCashEquivalentsAtCarryingValue')
  GROUP BY cik, ends, tag),
income AS (
  SELECT cik, ends, arg_min(val, seq) AS net_income FROM entries
  WHERE tag = 'NetIncomeLoss' AND datediff('day', starts, ends) > 300 AND year(ends) = fy GROUP BY cik, ends),
sheets AS (
  SELECT cik, ends, max(val) FILTER (tag = 'Assets') AS assets, max(val) FILTER (tag = 'Liabilities') AS liabilities,
         max(val) FILTER (tag = 'StockholdersEquity') AS equity, max(val) FILTER (tag = 'CashAndCashEquivalentsAtCarryingValue') AS cash
  FROM balances GROUP BY cik, ends)
SELECT u.ticker, s.ends AS period_end, assets, liabilities, equity, cash, net_income,
       liabilities * 100 / nullif(assets, 0) AS liabilities_pct,
       CASE WHEN net_income < 0 THEN cash / -net_income END AS runway_years
FROM (SELECT DISTINCT ticker FROM universe) u JOIN best b ON b.ticker = upper(u.ticker) JOIN sheets s ON s.cik = b.cik
LEFT JOIN income i ON i.cik = s.cik AND i.ends = s.ends
