WITH best AS (SELECT ticker, arg_min(cik_str, ordinal) AS cik FROM ticker_directory GROUP BY ticker),
u AS (SELECT DISTINCT ticker FROM universe),
r AS (SELECT u.ticker, best.cik FROM u LEFT JOIN best ON upper(u.ticker) = best.ticker),
tags(tag) AS (VALUES ('Revenues'), ('RevenueFromContractWithCustomerExcludingAssessedTax'),
  ('RegulatedAndUnregulatedOperatingRevenue'), ('SalesRevenueGoodsNet'), ('SalesRevenueNet'), ('NetIncomeLoss'))
SELECT ticker, CAST(NULL AS VARCHAR) AS tag, 'no_cik' AS reason FROM r WHERE cik IS NULL
UNION ALL
SELECT r.ticker, tags.tag, 'no_tag_data' FROM r, tags
WHERE r.cik IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fact_entries f
  WHERE f.cik = r.cik AND f.tag = tags.tag AND f.taxonomy = 'us-gaap' AND f.unit = 'USD')
