WITH RECURSIVE periods AS (
  SELECT ticker, metric, period_start AS s, period_end AS e, count(*) AS n FROM stored_financials
  WHERE metric IN ('Revenue', 'NetIncomeLoss') AND period_end >= period_start GROUP BY ALL
), reach AS (
  -- the earliest start that each period reaches over overlaps
  SELECT ticker, metric, s, e, s AS low FROM periods
  UNION
  SELECT p.ticker, p.metric, p.s, p.e, r.low FROM reach r JOIN periods p
  ON p.ticker = r.ticker AND p.metric = r.metric AND p.s <= r.e AND r.s <= p.e
), grouped AS (SELECT ticker, metric, s, e, min(low) AS first_start FROM reach GROUP BY ALL)
SELECT ticker, metric, first_start, max(e) AS last_end, count(*) AS n_periods, sum(n)::BIGINT AS n_rows
FROM grouped JOIN periods USING (ticker, metric, s, e) GROUP BY ticker, metric, first_start HAVING count(*) > 1
