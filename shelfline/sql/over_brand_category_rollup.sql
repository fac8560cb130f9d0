-- Rows and products per brand and category, brand subtotals and the grand total.
SELECT CASE grouping(brand, category) WHEN 0 THEN 'brand_category' WHEN 1 THEN 'brand' ELSE 'all' END AS level,
       brand, category, count(*) AS row_count, count(DISTINCT id) AS product_count
FROM latest_processed GROUP BY ROLLUP (brand, category)
