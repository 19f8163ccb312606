WITH u AS (SELECT DISTINCT ticker FROM universe),
rng AS (
  SELECT u.ticker, coalesce(CAST(max(p.trade_date) + INTERVAL 1 DAY AS DATE), DATE '1990-01-01') AS lo,
         count(p.ticker) AS n_stored
  FROM u LEFT JOIN stored_prices p ON p.ticker = u.ticker GROUP BY u.ticker),
np AS (
  SELECT b.Ticker AS ticker, count(DISTINCT CAST(b.Date AS DATE)) AS n
  FROM price_bars b JOIN rng ON b.Ticker = rng.ticker
  WHERE b.fetched_at < TIMESTAMP '2025-01-07 00:00:00'
    AND CAST(b.Date AS DATE) >= rng.lo AND CAST(b.Date AS DATE) < DATE '2025-01-06'
  GROUP BY b.Ticker),
best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
r AS (SELECT u.ticker, best.cik FROM u LEFT JOIN best ON upper(u.ticker) = best.ticker),
wm AS (SELECT ticker, max(period_end) AS mark FROM stored_financials GROUP BY ticker),
p AS (
  SELECT cik, tag, seq, val, fy, form,
         CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
         CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end
  FROM fact_entries
  WHERE taxonomy = 'us-gaap' AND unit = 'USD'
    AND tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax',
                'RegulatedAndUnregulatedOperatingRevenue', 'SalesRevenueGoodsNet', 'SalesRevenueNet', 'NetIncomeLoss')),
nf AS (
  SELECT r.ticker, count(*) AS n
  FROM p JOIN r ON p.cik = r.cik LEFT JOIN wm ON wm.ticker = r.ticker
  WHERE p.form = '10-K' AND p.period_start IS NOT NULL AND p.period_end IS NOT NULL
    AND datediff('day', p.period_start, p.period_end) > 300 AND year(p.period_end) = p.fy
    AND (wm.mark IS NULL OR p.period_end > wm.mark)
  GROUP BY r.ticker),
gaap AS (SELECT DISTINCT cik FROM fact_entries WHERE taxonomy = 'us-gaap')
SELECT rng.ticker, 'prices' AS dataset, CAST(coalesce(np.n, 0) AS BIGINT) AS n_rows,
       CASE WHEN coalesce(np.n, 0) > 0 THEN 'fetched'
            WHEN rng.n_stored = 0 THEN 'empty_first_load' ELSE 'up_to_date' END AS outcome
FROM rng LEFT JOIN np ON np.ticker = rng.ticker
UNION ALL
SELECT r.ticker, 'financials', CAST(coalesce(nf.n, 0) AS BIGINT),
       CASE WHEN r.cik IS NULL OR r.cik NOT IN (SELECT cik FROM gaap) THEN 'failed'
            WHEN coalesce(nf.n, 0) > 0 THEN 'fetched' ELSE 'up_to_date' END
FROM r LEFT JOIN nf ON nf.ticker = r.ticker
