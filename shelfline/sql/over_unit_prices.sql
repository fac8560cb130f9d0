-- Price per millilitre, gram or ounce of current products, ranked within category and unit.
WITH amounts AS (
  SELECT id, currentPrice, regexp_replace(category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS category,
         coalesce(TRY_CAST(regexp_extract(size, '^[\s\x0B\x{85}\p{Z}]*([0-9]+)[\s\x0B\x{85}\p{Z}]*[xX]', 1) AS DOUBLE), 1) AS pack,
         TRY_CAST(regexp_extract(size, '(?i)(?:^|[^0-9.,])([0-9]+(?:\.[0-9]+)?|\.[0-9]+)[\s\x0B\x{85}\p{Z}]*ml(?:\P{L}|$)', 1) AS DOUBLE) AS ml,
         TRY_CAST(regexp_extract(size, '(?i)(?:^|[^0-9.,])([0-9]+(?:\.[0-9]+)?|\.[0-9]+)[\s\x0B\x{85}\p{Z}]*g(?:\P{L}|$)', 1) AS DOUBLE) AS g,
         TRY_CAST(regexp_extract(size, '(?i)(?:^|[^0-9.,])([0-9]+(?:\.[0-9]+)?|\.[0-9]+)[\s\x0B\x{85}\p{Z}]*(?:fl\.? )?oz(?:\P{L}|$)', 1) AS DOUBLE) AS oz
  FROM current WHERE currentPrice > 0),
sized AS (
  SELECT id, category, coalesce(ml, g, oz) * pack AS quantity, currentPrice,
         CASE WHEN ml IS NOT NULL THEN 'ml' WHEN g IS NOT NULL THEN 'g' ELSE 'oz' END AS unit FROM amounts),
priced AS (
  SELECT id, category, quantity, unit,
         CAST(round(CAST(CAST(currentPrice / quantity AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS unit_price
  FROM sized WHERE quantity > 0)
SELECT id, category, quantity, unit, unit_price, count(*) OVER (PARTITION BY category, unit) AS compared_count,
       rank() OVER (PARTITION BY category, unit ORDER BY unit_price) AS price_rank
FROM priced
