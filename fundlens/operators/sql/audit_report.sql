WITH dup AS (
  SELECT ticker, metric, CAST(sum(n) AS BIGINT) AS n_rows FROM (
    SELECT ticker, metric, period_start, period_end, count(*) AS n FROM stored_financials
    WHERE metric IN ('Revenue', 'NetIncomeLoss')
    GROUP BY ticker, metric, period_start, period_end HAVING count(*) > 1)
  GROUP BY ticker, metric),
y AS (SELECT DISTINCT ticker, metric, CAST(year(period_end) AS INTEGER) AS y FROM stored_financials
      WHERE metric IN ('Revenue', 'NetIncomeLoss')),
b AS (SELECT ticker, metric, min(y) AS lo, max(y) AS hi FROM y GROUP BY ticker, metric),
miss AS (
  SELECT b.ticker, b.metric, count(*) AS n_rows FROM b, generate_series(b.lo, b.hi) g
  WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.ticker = b.ticker AND y.metric = b.metric AND y.y = g.generate_series)
  GROUP BY b.ticker, b.metric),
nz AS (SELECT count(*) AS n_rows FROM stored_financials WHERE amount IS NULL OR amount = 0),
ex AS (SELECT coalesce(sum(n), 0) AS n_rows FROM (
  SELECT count(*) AS n FROM stored_financials
  GROUP BY ticker, metric, period_start, period_end, amount, fiscal_year_filed, form HAVING count(*) > 1)),
thin AS (SELECT count(*) AS n_rows FROM (
  SELECT 1 FROM stored_prices GROUP BY ticker, year(trade_date) HAVING count(*) < 200)),
issues AS (
  SELECT 1 AS k, 'duplicate_periods' AS check_name, ticker, metric, n_rows FROM dup
  UNION ALL SELECT 2, 'missing_years', ticker, metric, n_rows FROM miss
  UNION ALL SELECT 3, 'null_or_zero', NULL, NULL, n_rows FROM nz WHERE n_rows > 0
  UNION ALL SELECT 4, 'exact_duplicates', NULL, NULL, n_rows FROM ex WHERE n_rows > 0
  UNION ALL SELECT 5, 'thin_years', NULL, NULL, n_rows FROM thin WHERE n_rows > 0)
SELECT CAST(row_number() OVER (ORDER BY k, ticker NULLS FIRST, metric NULLS FIRST) AS INTEGER) AS issue_no,
       check_name, ticker, metric, CAST(n_rows AS BIGINT) AS n_rows
FROM issues ORDER BY issue_no
