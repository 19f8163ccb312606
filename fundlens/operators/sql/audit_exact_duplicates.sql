SELECT ticker, metric, period_start, period_end, amount, fiscal_year_filed, form, count(*) AS n_rows
FROM stored_financials
GROUP BY ticker, metric, period_start, period_end, amount, fiscal_year_filed, form
HAVING count(*) > 1
