-- Ids with several rows in one snapshot; distinct rows compare all columns.
WITH d AS (SELECT DISTINCT * FROM catalog_raw WHERE id IS NOT NULL)
SELECT t.snapshot, t.id, t.row_count, d2.distinct_row_count, d2.distinct_row_count > 1 AS conflicting
FROM (SELECT snapshot, id, count(*) AS row_count FROM catalog_raw WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) AS t
JOIN (SELECT snapshot, id, count(*) AS distinct_row_count FROM d GROUP BY 1, 2) AS d2 USING (snapshot, id)
