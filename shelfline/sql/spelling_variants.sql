-- Raw spellings of brand and category with their normalized forms.
WITH v AS (
  SELECT 'brand' AS column_name, brand AS raw_value FROM catalog_raw WHERE brand IS NOT NULL
  UNION ALL SELECT 'category', category FROM catalog_raw WHERE category IS NOT NULL),
c AS (SELECT column_name, raw_value, lower(trim(raw_value, ' ')) AS normalized, count(*) AS row_count FROM v GROUP BY 1, 2)
SELECT column_name, raw_value, normalized, row_count,
       count(*) OVER (PARTITION BY column_name, normalized) AS variant_count
FROM c
