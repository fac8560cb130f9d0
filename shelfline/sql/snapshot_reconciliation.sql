-- Raw, processed, dropped, quarantined, repeated and null-id rows per snapshot.
WITH f AS (
  SELECT *,
    brand IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan'))
      AND rating IS NOT NULL AND NOT (CAST(rating AS VARCHAR) IN ('nan', '-nan')) AS usable
  FROM catalog_raw),
g AS (
  SELECT snapshot, count(*) AS n_copies, max(usable) AS usable,
         max(CASE WHEN NOT usable THEN true
                  WHEN rating < 0 OR rating > 5 OR price < 0 OR value_price < 0 THEN true ELSE false END) AS quarantined,
         max(id IS NULL) AS null_id
  FROM f GROUP BY snapshot, landed_at, id, brand, category, name, size, rating, number_of_reviews, love, price, value_price, URL, MarketingFlags, MarketingFlags_content, options, details, how_to_use, ingredients, online_only, exclusive, limited_edition, limited_time_offer)
SELECT snapshot, sum(n_copies) AS raw_rows,
       sum(CASE WHEN usable THEN n_copies ELSE 0 END) AS processed_rows,
       sum(n_copies) - sum(CASE WHEN usable THEN n_copies ELSE 0 END) AS dropped_rows,
       sum(CASE WHEN quarantined THEN n_copies ELSE 0 END) AS quarantined_rows,
       sum(n_copies - 1) AS repeated_rows,
       sum(CASE WHEN null_id THEN n_copies ELSE 0 END) AS null_id_rows
FROM g GROUP BY snapshot
