-- Rows whose id is missing or is not the one that belongs to their page.
WITH pairs AS (SELECT URL, id, count(*) AS n FROM catalog_raw WHERE URL IS NOT NULL AND id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY URL ORDER BY n DESC) AS of_page, rank() OVER (PARTITION BY id ORDER BY n DESC) AS of_id,
         count(*) OVER (PARTITION BY URL, n) AS page_ties, count(*) OVER (PARTITION BY id, n) AS id_ties FROM pairs),
belongs AS (SELECT URL, id AS repaired_id FROM ranked WHERE of_page = 1 AND of_id = 1 AND page_ties = 1 AND id_ties = 1)
SELECT snapshot, landed_at, r.URL, name, id, repaired_id
FROM catalog_raw AS r LEFT JOIN belongs AS b ON r.URL = b.URL
WHERE r.URL IS NOT NULL AND (id IS NULL OR id IS DISTINCT FROM repaired_id)
