SELECT Ticker AS ticker, CAST(Date AS DATE) AS trade_date,
       CASE WHEN isnan(Open) THEN NULL ELSE Open END AS open,
       CASE WHEN isnan(High) THEN NULL ELSE High END AS high,
       CASE WHEN isnan(Low) THEN NULL ELSE Low END AS low,
       CASE WHEN isnan(Close) THEN NULL ELSE Close END AS close,
       Volume AS volume, fetched_at
FROM price_bars
