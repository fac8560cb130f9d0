-- Product dimension of the newest snapshot: first candidate per id by the other eight columns.
WITH b AS (
  SELECT brand_name, row_number() OVER (ORDER BY brand_name NULLS LAST) - 1 AS brand_id
  FROM (SELECT DISTINCT lower(trim(brand, ' ')) AS brand_name FROM latest_processed) AS d),
c AS (
  SELECT category_name, row_number() OVER (ORDER BY category_name NULLS LAST) - 1 AS category_id
  FROM (SELECT DISTINCT lower(trim(category, ' ')) AS category_name FROM latest_processed) AS d),
cand AS (
  SELECT p.id AS product_id, trim(p.name, ' ') AS product_name, p.size_value, p.size_unit,
         p.currentPrice, p.originalPrice, p.discount_percentage,
         CAST(b.brand_id AS BIGINT) AS brand_id, CAST(c.category_id AS BIGINT) AS category_id
  FROM latest_processed AS p
  LEFT JOIN b ON lower(trim(p.brand, ' ')) = b.brand_name
  LEFT JOIN c ON lower(trim(p.category, ' ')) = c.category_name)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
    size_value NULLS LAST, size_unit NULLS LAST, currentPrice NULLS LAST, originalPrice NULLS LAST,
    discount_percentage NULLS LAST, brand_id NULLS LAST, category_id NULLS LAST) AS rn
  FROM cand) AS t
WHERE rn = 1
