WITH m(tag, metric, priority) AS (VALUES
  ('Revenues', 'Revenue', 0),
  ('RevenueFromContractWithCustomerExcludingAssessedTax', 'Revenue', 1),
  ('RegulatedAndUnregulatedOperatingRevenue', 'Revenue', 2),
  ('SalesRevenueGoodsNet', 'Revenue', 3),
  ('SalesRevenueNet', 'Revenue', 4),
  ('NetIncomeLoss', 'NetIncomeLoss', 5))
SELECT f.cik, f.tag, f.seq, f.period_end, coalesce(m.metric, f.tag) AS metric, CAST(m.priority AS INTEGER) AS priority
FROM fact_entries f LEFT JOIN m ON f.tag = m.tag
