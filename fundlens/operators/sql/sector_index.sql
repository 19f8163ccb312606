-- The growth since the start is built up one day after the other; the level starts at 100.
WITH RECURSIVE
closes AS (
    SELECT ticker, trade_date, min(close) AS close FROM stored_prices
    WHERE close IS NOT NULL AND NOT isnan(close)
    GROUP BY ticker, trade_date HAVING count(DISTINCT close) = 1
),
moves AS (
    SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS before FROM closes
),
days AS (
    SELECT c.sector, m.trade_date, count(*) AS n_tickers, avg(m.close / m.before - 1) AS index_return,
           row_number() OVER (PARTITION BY c.sector ORDER BY m.trade_date) AS k
    FROM moves m JOIN (SELECT DISTINCT ticker, sector FROM companies) c USING (ticker)
    WHERE m.before <> 0 GROUP BY c.sector, m.trade_date
),
growths AS (
    SELECT *, 1 + index_return AS growth, greatest(1, 1 + index_return) AS peak FROM days WHERE k = 1
    UNION ALL
    SELECT d.*, g.growth * (1 + d.index_return), greatest(g.peak, g.growth * (1 + d.index_return))
    FROM growths g JOIN days d ON d.sector IS NOT DISTINCT FROM g.sector AND d.k = g.k + 1
)
SELECT sector, trade_date, n_tickers, index_return, 100 * growth AS level, (100 * peak - 100 * growth) * 100 / (100 * peak) AS below_peak_pct FROM growths
