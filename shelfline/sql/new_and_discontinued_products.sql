-- Products present, new and dropped per export day.
WITH p AS (
  SELECT DISTINCT id, CAST(regexp_extract(snapshot, '(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS d
  FROM catalog_raw WHERE id IS NOT NULL),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM p) AS x),
firsts AS (SELECT id, min(d) AS d FROM p GROUP BY id)
SELECT dates.d AS snapshot_date,
       (SELECT count(*) FROM p WHERE p.d = dates.d) AS product_count,
       (SELECT count(*) FROM firsts WHERE firsts.d = dates.d) AS new_count,
       CASE WHEN dates.prev IS NULL THEN 0 ELSE
         (SELECT count(*) FROM p AS a WHERE a.d = dates.prev
            AND NOT EXISTS (SELECT 1 FROM p AS b WHERE b.d = dates.d AND b.id = a.id)) END AS dropped_count
FROM dates
