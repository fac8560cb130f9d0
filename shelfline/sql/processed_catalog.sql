-- Processed catalog: every usable catalog_raw row, renamed, typed, normalized and derived.
-- Rounding goes through the decimal text of the double (half away from zero).
SELECT
  snapshot, landed_at, id,
  lower(trim(brand, ' ')) AS brand,
  lower(trim(category, ' ')) AS category,
  trim(name, ' ') AS name,
  size,
  CAST(rating AS DOUBLE) AS rating,
  CAST(number_of_reviews AS DOUBLE) AS number_of_reviews,
  CAST(love AS DOUBLE) AS liked,
  CAST(price AS DOUBLE) AS currentPrice,
  CAST(value_price AS DOUBLE) AS originalPrice,
  URL, MarketingFlags, MarketingFlags_content, options, details, how_to_use, ingredients,
  CAST(online_only AS BOOLEAN) AS online_only,
  CAST(exclusive AS BOOLEAN) AS exclusive,
  TRY_CAST(regexp_replace(size, '[^0-9.]', '', 'g') AS DOUBLE) AS size_value,
  CASE WHEN regexp_matches(size, '(?i)ml') THEN 'ml'
       WHEN regexp_matches(size, '(?i)oz') THEN 'oz' END AS size_unit,
  CASE WHEN value_price IS NULL OR value_price = 0 THEN NULL
       WHEN (CAST((value_price - price) / value_price * 100 AS VARCHAR) IN ('nan', '-nan')) THEN (value_price - price) / value_price * 100
       ELSE CAST(round(CAST(CAST((value_price - price) / value_price * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
  END AS discount_percentage,
  CASE WHEN love IS NULL OR love = 0 THEN NULL
       ELSE CAST(round(CAST(CAST(CAST(number_of_reviews AS DOUBLE) / love AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE)
  END AS review_density
FROM catalog_raw
WHERE brand IS NOT NULL AND category IS NOT NULL
  AND price IS NOT NULL AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan'))
  AND rating IS NOT NULL AND NOT (CAST(rating AS VARCHAR) IN ('nan', '-nan'))
