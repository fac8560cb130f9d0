-- Brand dimension of the newest snapshot: dense keys in code-point order, null last.
SELECT brand_name, CAST(row_number() OVER (ORDER BY brand_name NULLS LAST) - 1 AS BIGINT) AS brand_id
FROM (SELECT DISTINCT lower(trim(brand, ' ')) AS brand_name FROM latest_processed) AS d
