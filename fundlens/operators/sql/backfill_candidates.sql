WITH c AS (
  SELECT Ticker AS ticker, CAST(Date AS DATE) AS trade_date, fetched_at,
         CASE WHEN isnan(Open) THEN NULL ELSE Open END AS open,
         CASE WHEN isnan(High) THEN NULL ELSE High END AS high,
         CASE WHEN isnan(Low) THEN NULL ELSE Low END AS low,
         CASE WHEN isnan(Close) THEN NULL ELSE Close END AS close,
         Volume AS volume
  FROM price_bars
  WHERE Ticker IN (SELECT ticker FROM universe)
    AND CAST(Date AS DATE) >= DATE '1990-01-01' AND CAST(Date AS DATE) < DATE '2020-01-01'),
b AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.ticker, c.trade_date
           ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                    close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM c)
SELECT ticker, trade_date, open, high, low, close, volume FROM b
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.ticker = b.ticker AND s.trade_date = b.trade_date)
