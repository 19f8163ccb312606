WITH rng AS (
  SELECT u.ticker, coalesce(CAST(max(p.trade_date) + INTERVAL 1 DAY AS DATE), DATE '1990-01-01') AS lo
  FROM (SELECT DISTINCT ticker FROM universe) u LEFT JOIN stored_prices p ON p.ticker = u.ticker
  GROUP BY u.ticker),
c AS (
  SELECT Ticker AS ticker, CAST(Date AS DATE) AS trade_date, fetched_at,
         CASE WHEN isnan(Open) THEN NULL ELSE Open END AS open,
         CASE WHEN isnan(High) THEN NULL ELSE High END AS high,
         CASE WHEN isnan(Low) THEN NULL ELSE Low END AS low,
         CASE WHEN isnan(Close) THEN NULL ELSE Close END AS close,
         Volume AS volume
  FROM price_bars),
b AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.ticker, c.trade_date
           ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                    close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM c JOIN rng ON c.ticker = rng.ticker
  WHERE c.fetched_at < TIMESTAMP '2025-01-07 00:00:00' AND c.trade_date >= rng.lo AND c.trade_date < DATE '2025-01-06')
SELECT ticker, trade_date, open, high, low, close, volume FROM b WHERE rn = 1
