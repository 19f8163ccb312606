SELECT ticker, name, sector FROM companies
