-- Distinct current products listing each ingredient.
WITH t AS (
  SELECT id, regexp_replace(lower(ingredients), '^-+', '') AS s FROM current WHERE ingredients IS NOT NULL),
u AS (SELECT id, CASE WHEN contains(s, ':') THEN regexp_replace(s, '^[^:]*:', '') ELSE s END AS s FROM t),
p AS (SELECT id, rtrim(trim(unnest(string_split(s, ',')), ' '), '.') AS ingredient FROM u)
SELECT ingredient, count(DISTINCT id) AS product_count FROM p WHERE ingredient <> '' GROUP BY ingredient
