WITH p AS (
  SELECT cik, fy, CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS s, CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS e
  FROM fact_entries WHERE taxonomy = 'us-gaap' AND form = '10-K')
SELECT cik, fy, count(*) AS n_entries FROM p
WHERE s IS NOT NULL AND e IS NOT NULL AND datediff('day', s, e) > 300 AND fy IS NOT NULL AND year(e) > fy
GROUP BY cik, fy
