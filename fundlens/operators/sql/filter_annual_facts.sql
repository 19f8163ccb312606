WITH p AS (
  SELECT cik, taxonomy, tag, unit, seq, val, fy, form,
         CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
         CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end
  FROM fact_entries)
SELECT cik, taxonomy, tag, unit, seq, period_start, period_end, val, fy, form,
       CAST(datediff('day', period_start, period_end) AS INTEGER) AS duration_days
FROM p
WHERE form = '10-K' AND period_start IS NOT NULL AND period_end IS NOT NULL
  AND datediff('day', period_start, period_end) > 300 AND year(period_end) = fy
