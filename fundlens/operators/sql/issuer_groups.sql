WITH RECURSIVE e AS (SELECT DISTINCT cik_str AS cik, ticker FROM ticker_directory),
pairs AS (SELECT DISTINCT a.cik AS a, b.cik AS b FROM e a JOIN e b ON a.ticker = b.ticker),
reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a),
g AS (SELECT a AS cik, min(b) AS group_id FROM reach GROUP BY a)
SELECT cik, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
