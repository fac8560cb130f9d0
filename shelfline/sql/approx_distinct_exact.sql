-- Exact distinct product ids per normalized brand (an estimate within 5% passes).
SELECT lower(trim(brand, ' ')) AS brand, count(DISTINCT id) AS product_count_estimate
FROM catalog_raw WHERE id IS NOT NULL AND brand IS NOT NULL GROUP BY 1
