SELECT cik, taxonomy, tag, unit, seq, val, fy, form,
       CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS period_start,
       CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS period_end,
       CAST(datediff('day', CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE),
                            CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE)) AS INTEGER) AS duration_days
FROM fact_entries
