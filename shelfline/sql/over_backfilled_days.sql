-- Every export day with its processed rows and broken values; days without broken values are written.
WITH days AS (
  SELECT snapshot, count(*) AS n,
         count(*) FILTER (WHERE rating < 0 OR rating > 5) + count(*) FILTER (WHERE currentPrice < 0)
           + count(*) FILTER (WHERE originalPrice < 0) AS bad
  FROM processed GROUP BY snapshot)
SELECT s.snapshot, CASE WHEN coalesce(bad, 0) > 0 THEN 'rejected' ELSE 'written' END AS status,
       coalesce(n, 0) AS row_count, coalesce(bad, 0) AS violation_count
FROM (SELECT DISTINCT snapshot FROM catalog_raw) s LEFT JOIN days USING (snapshot)
