WITH bars AS (
    SELECT ticker, trade_date, CASE WHEN NOT isnan(close) THEN close END AS close FROM stored_prices
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close NULLS FIRST) AS k FROM bars
),
firsts AS (SELECT ticker, trade_date, min(k) AS k FROM numbered GROUP BY ticker, trade_date),
dates AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS place FROM (SELECT DISTINCT trade_date FROM bars)),
wanted AS (SELECT ticker, trade_date FROM (SELECT DISTINCT ticker FROM bars), dates),
anchors AS (
    SELECT w.ticker, w.trade_date, f.k FROM wanted w
    ASOF JOIN firsts f ON w.ticker = f.ticker AND w.trade_date <= f.trade_date
),
means AS (
    SELECT a.trade_date, count(*) AS n_tickers, avg((t.close - b.close) * 100 / b.close) AS mean_return
    FROM anchors a
    JOIN numbered b ON b.ticker = a.ticker AND b.k = a.k - 5
    JOIN numbered t ON t.ticker = a.ticker AND t.k = a.k + 5
    WHERE b.close <> 0 AND t.close IS NOT NULL GROUP BY a.trade_date
),
owned AS (
    SELECT e.event_date, (SELECT min(place) FROM dates d WHERE d.trade_date >= e.event_date) AS place
    FROM policy_events e WHERE e.event_date >= (SELECT min(trade_date) FROM dates)
)
SELECT m.trade_date, m.n_tickers, m.mean_return,
       (SELECT count(*) FROM means o WHERE year(o.trade_date) = year(m.trade_date) AND abs(round(o.mean_return, 8)) >= abs(round(m.mean_return, 8)))
           / (SELECT count(*) FROM means o WHERE year(o.trade_date) = year(m.trade_date)) AS share_as_large,
       (SELECT max(event_date) FROM owned o WHERE o.place = d.place) AS event_date,
       EXISTS (SELECT 1 FROM owned o WHERE o.place BETWEEN d.place - 5 AND d.place + 5) AS event_near
FROM means m JOIN dates d USING (trade_date)
