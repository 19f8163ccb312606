WITH cand AS (
  SELECT cik, count(DISTINCT CASE WHEN tag NOT IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax',
      'RegulatedAndUnregulatedOperatingRevenue', 'SalesRevenueGoodsNet', 'SalesRevenueNet') THEN tag END) AS n_candidate_tags
  FROM fact_entries WHERE taxonomy = 'us-gaap' AND contains(tag, 'Revenue') GROUP BY cik),
p AS (
  SELECT cik, fy, form,
         CAST(try_strptime(period_start, '%Y-%m-%d') AS DATE) AS s, CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS e
  FROM fact_entries
  WHERE unit = 'USD' AND tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax',
      'RegulatedAndUnregulatedOperatingRevenue', 'SalesRevenueGoodsNet', 'SalesRevenueNet')),
covered AS (SELECT DISTINCT cik FROM p
            WHERE form = '10-K' AND s IS NOT NULL AND e IS NOT NULL AND datediff('day', s, e) > 300 AND year(e) = fy)
SELECT cik, n_candidate_tags FROM cand WHERE cik NOT IN (SELECT cik FROM covered)
