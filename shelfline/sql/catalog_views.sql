-- Shared relations over catalog_raw: processed rows, the newest snapshot's processed rows,
-- one representative per (id, snapshot) by the tie rule, and each product's current row.
processed AS ({processed}),
latest_processed AS (
  SELECT * FROM processed WHERE snapshot = (SELECT max(snapshot) FROM catalog_raw)
),
reps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot ORDER BY landed_at NULLS LAST, brand NULLS LAST, category NULLS LAST, name NULLS LAST, size NULLS LAST, rating NULLS LAST, number_of_reviews NULLS LAST, liked NULLS LAST, currentPrice NULLS LAST, originalPrice NULLS LAST, URL NULLS LAST, MarketingFlags NULLS LAST, MarketingFlags_content NULLS LAST, options NULLS LAST, details NULLS LAST, how_to_use NULLS LAST, ingredients NULLS LAST, online_only NULLS LAST, exclusive NULLS LAST, size_value NULLS LAST, size_unit NULLS LAST, discount_percentage NULLS LAST, review_density NULLS LAST) AS rn
    FROM processed WHERE id IS NOT NULL) AS t
  WHERE rn = 1
),
dated_reps AS (
  SELECT *, CAST(regexp_extract(snapshot, '(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS snapshot_date FROM reps
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot DESC) AS rn FROM reps) AS t
  WHERE rn = 1
)
