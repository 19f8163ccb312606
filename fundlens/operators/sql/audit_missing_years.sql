WITH y AS (SELECT DISTINCT ticker, metric, CAST(year(period_end) AS INTEGER) AS y FROM stored_financials
           WHERE metric IN ('Revenue', 'NetIncomeLoss')),
b AS (SELECT ticker, metric, min(y) AS lo, max(y) AS hi FROM y GROUP BY ticker, metric),
c AS (SELECT b.ticker, b.metric, CAST(g.generate_series AS INTEGER) AS missing_year
      FROM b, generate_series(b.lo, b.hi) g)
SELECT c.ticker, c.metric, c.missing_year FROM c
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.ticker = c.ticker AND y.metric = c.metric AND y.y = c.missing_year)
