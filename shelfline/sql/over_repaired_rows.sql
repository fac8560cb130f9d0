-- Raw rows without brand, category, price or rating that earlier exports of the product complete.
WITH raw AS (
  SELECT row_number() OVER () AS k, * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
                                               CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating)
  FROM catalog_raw WHERE id IS NOT NULL),
gaps AS (SELECT * FROM raw WHERE brand IS NULL OR category IS NULL OR price IS NULL OR rating IS NULL),
known AS (
  SELECT g.k, (SELECT r.brand FROM raw r WHERE r.id = g.id AND r.snapshot < g.snapshot AND r.brand IS NOT NULL ORDER BY r.snapshot DESC, r.brand LIMIT 1) AS brand,
         (SELECT r.category FROM raw r WHERE r.id = g.id AND r.snapshot < g.snapshot AND r.category IS NOT NULL ORDER BY r.snapshot DESC, r.category LIMIT 1) AS category,
         (SELECT r.price FROM raw r WHERE r.id = g.id AND r.snapshot < g.snapshot AND r.price IS NOT NULL ORDER BY r.snapshot DESC, r.price LIMIT 1) AS price,
         (SELECT r.rating FROM raw r WHERE r.id = g.id AND r.snapshot < g.snapshot AND r.rating IS NOT NULL ORDER BY r.snapshot DESC, r.rating LIMIT 1) AS rating
  FROM gaps g)
SELECT g.snapshot, g.landed_at, g.id, lower(trim(coalesce(g.brand, n.brand), ' ')) AS brand,
       lower(trim(coalesce(g.category, n.category), ' ')) AS category, trim(g.name, ' ') AS name,
       coalesce(g.rating, n.rating) AS rating, coalesce(g.price, n.price) AS currentPrice,
       list_filter([CASE WHEN g.brand IS NULL THEN 'brand' END, CASE WHEN g.category IS NULL THEN 'category' END,
                    CASE WHEN g.price IS NULL THEN 'price' END, CASE WHEN g.rating IS NULL THEN 'rating' END],
                   lambda x: x IS NOT NULL) AS filled_columns
FROM gaps g JOIN known n USING (k)
WHERE coalesce(g.brand, n.brand) IS NOT NULL AND coalesce(g.category, n.category) IS NOT NULL
  AND coalesce(g.price, n.price) IS NOT NULL AND coalesce(g.rating, n.rating) IS NOT NULL
