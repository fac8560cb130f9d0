-- Quarantined raw rows per snapshot and reason.
WITH r AS (
  SELECT snapshot,
    list_filter([
      CASE WHEN brand IS NULL THEN 'brand_missing' END,
      CASE WHEN category IS NULL THEN 'category_missing' END,
      CASE WHEN price IS NULL OR (CAST(price AS VARCHAR) IN ('nan', '-nan')) THEN 'price_missing' END,
      CASE WHEN rating IS NULL OR (CAST(rating AS VARCHAR) IN ('nan', '-nan')) THEN 'rating_missing' END,
      CASE WHEN brand IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
                AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan')) AND rating IS NOT NULL
                AND NOT (CAST(rating AS VARCHAR) IN ('nan', '-nan')) THEN
        CASE WHEN rating < 0 OR rating > 5 THEN 'rating_out_of_range' END END,
      CASE WHEN brand IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
                AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan')) AND rating IS NOT NULL
                AND NOT (CAST(rating AS VARCHAR) IN ('nan', '-nan')) THEN
        CASE WHEN price < 0 THEN 'current_price_negative' END END,
      CASE WHEN brand IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
                AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan')) AND rating IS NOT NULL
                AND NOT (CAST(rating AS VARCHAR) IN ('nan', '-nan')) THEN
        CASE WHEN value_price < 0 THEN 'original_price_negative' END END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM catalog_raw)
SELECT snapshot, reason, count(*) AS row_count
FROM (SELECT snapshot, unnest(reasons) AS reason FROM r) AS u
GROUP BY snapshot, reason
