SELECT ticker, metric, period_end FROM stored_financials WHERE amount IS NULL OR amount = 0
