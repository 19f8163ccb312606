SELECT cik, taxonomy, tag, unit, seq,
       CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
       CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end,
       val, fy, fp, form, CAST(try_strptime(filed, '%Y-%m-%d') AS DATE) AS filed, accn
FROM fact_entries
WHERE try_strptime(period_end, '%Y-%m-%d') IS NOT NULL
  AND (period_start IS NULL OR try_strptime(period_start, '%Y-%m-%d') IS NOT NULL)
