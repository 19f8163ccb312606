SELECT ticker, trade_date, close FROM stored_prices ORDER BY trade_date
