-- The six quality rules over all processed rows.
SELECT rule, "column", element_count, missing_count, unexpected_count, unexpected_count = 0 AS success
FROM (
  SELECT 'brand_not_null' AS rule, 'brand' AS "column", count(*) AS element_count,
         count(*) FILTER (WHERE brand IS NULL) AS missing_count,
         count(*) FILTER (WHERE brand IS NULL) AS unexpected_count FROM processed
  UNION ALL
  SELECT 'rating_between_0_and_5', 'rating', count(*),
         count(*) FILTER (WHERE rating IS NULL OR (CAST(rating AS VARCHAR) IN ('nan', '-nan'))),
         count(*) FILTER (WHERE NOT (rating IS NULL OR (CAST(rating AS VARCHAR) IN ('nan', '-nan'))) AND (rating < 0 OR rating > 5)) FROM processed
  UNION ALL
  SELECT 'currentPrice_at_least_0', 'currentPrice', count(*),
         count(*) FILTER (WHERE currentPrice IS NULL OR (CAST(currentPrice AS VARCHAR) IN ('nan', '-nan'))),
         count(*) FILTER (WHERE NOT (currentPrice IS NULL OR (CAST(currentPrice AS VARCHAR) IN ('nan', '-nan'))) AND currentPrice < 0) FROM processed
  UNION ALL
  SELECT 'originalPrice_at_least_0', 'originalPrice', count(*),
         count(*) FILTER (WHERE originalPrice IS NULL OR (CAST(originalPrice AS VARCHAR) IN ('nan', '-nan'))),
         count(*) FILTER (WHERE NOT (originalPrice IS NULL OR (CAST(originalPrice AS VARCHAR) IN ('nan', '-nan'))) AND originalPrice < 0) FROM processed
  UNION ALL
  SELECT 'discount_percentage_is_float', 'discount_percentage', count(*),
         count(*) FILTER (WHERE discount_percentage IS NULL OR (CAST(discount_percentage AS VARCHAR) IN ('nan', '-nan'))),
         0 FROM processed
  UNION ALL
  SELECT 'category_not_null', 'category', count(*),
         count(*) FILTER (WHERE category IS NULL),
         count(*) FILTER (WHERE category IS NULL) FROM processed
) AS r
