-- Processed rows of the text-typed feed: strict numbers, yes/no flags, text ids kept.
WITH t AS (
  SELECT *,
    regexp_replace(rating, '^\s+|\s+$', '', 'g') AS r_t,
    regexp_replace(number_of_reviews, '^\s+|\s+$', '', 'g') AS n_t,
    regexp_replace(love, '^\s+|\s+$', '', 'g') AS l_t,
    regexp_replace(price, '^\s+|\s+$', '', 'g') AS p_t,
    regexp_replace(value_price, '^\s+|\s+$', '', 'g') AS v_t,
    lower(regexp_replace(online_only, '^\s+|\s+$', '', 'g')) AS o_t,
    lower(regexp_replace(exclusive, '^\s+|\s+$', '', 'g')) AS e_t
  FROM catalog_raw_text),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)') THEN TRY_CAST(r_t AS DOUBLE) END AS rating_d,
    CASE WHEN regexp_full_match(n_t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)') THEN TRY_CAST(n_t AS DOUBLE) END AS reviews_d,
    CASE WHEN regexp_full_match(l_t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)') THEN TRY_CAST(l_t AS DOUBLE) END AS liked_d,
    CASE WHEN regexp_full_match(p_t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)') THEN TRY_CAST(p_t AS DOUBLE) END AS price_d,
    CASE WHEN regexp_full_match(v_t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)') THEN TRY_CAST(v_t AS DOUBLE) END AS value_d
  FROM t)
SELECT
  snapshot, landed_at, id,
  lower(trim(brand, ' ')) AS brand, lower(trim(category, ' ')) AS category, trim(name, ' ') AS name, size,
  rating_d AS rating, reviews_d AS number_of_reviews, liked_d AS liked,
  price_d AS currentPrice, value_d AS originalPrice,
  URL, MarketingFlags, MarketingFlags_content, options, details, how_to_use, ingredients,
  CASE WHEN o_t IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN o_t IN ('0', 'false', 'f', 'no', 'n') THEN false END AS online_only,
  CASE WHEN e_t IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN e_t IN ('0', 'false', 'f', 'no', 'n') THEN false END AS exclusive,
  TRY_CAST(regexp_replace(size, '[^0-9.]', '', 'g') AS DOUBLE) AS size_value,
  CASE WHEN regexp_matches(size, '(?i)ml') THEN 'ml' WHEN regexp_matches(size, '(?i)oz') THEN 'oz' END AS size_unit,
  CASE WHEN value_d IS NULL OR value_d = 0 THEN NULL
       WHEN (CAST((value_d - price_d) / value_d * 100 AS VARCHAR) IN ('nan', '-nan')) OR isinf((value_d - price_d) / value_d * 100) THEN (value_d - price_d) / value_d * 100
       ELSE CAST(round(CAST(CAST((value_d - price_d) / value_d * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS discount_percentage,
  CASE WHEN liked_d IS NULL OR liked_d = 0 THEN NULL
       WHEN (CAST(reviews_d / liked_d AS VARCHAR) IN ('nan', '-nan')) OR isinf(reviews_d / liked_d) THEN reviews_d / liked_d
       ELSE CAST(round(CAST(CAST(reviews_d / liked_d AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) END AS review_density
FROM n
WHERE brand IS NOT NULL AND category IS NOT NULL
  AND price_d IS NOT NULL AND NOT (CAST(price_d AS VARCHAR) IN ('nan', '-nan')) AND rating_d IS NOT NULL AND NOT (CAST(rating_d AS VARCHAR) IN ('nan', '-nan'))
