-- Row counts of the four star-schema tables of the newest snapshot.
SELECT 'dim_brand' AS table_name, count(DISTINCT lower(trim(brand, ' '))) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS row_count FROM latest_processed
UNION ALL SELECT 'dim_category', count(DISTINCT lower(trim(category, ' '))) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM latest_processed
UNION ALL SELECT 'dim_product', count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM latest_processed
UNION ALL SELECT 'fact_reviews', count(*) FROM latest_processed
