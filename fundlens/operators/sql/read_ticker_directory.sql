SELECT ordinal, ticker, cik_str AS cik, lpad(CAST(cik_str AS VARCHAR), 10, '0') AS cik_padded, title
FROM ticker_directory
