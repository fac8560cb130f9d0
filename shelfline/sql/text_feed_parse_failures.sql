-- Present and unreadable values per snapshot and column of the text feed.
WITH v AS (
  SELECT snapshot, 'rating' AS column_name, rating AS value, 'n' AS kind FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'number_of_reviews', number_of_reviews, 'n' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'love', love, 'n' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'price', price, 'n' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'value_price', value_price, 'n' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'online_only', online_only, 'f' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'exclusive', exclusive, 'f' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'limited_edition', limited_edition, 'f' FROM catalog_raw_text
  UNION ALL SELECT snapshot, 'limited_time_offer', limited_time_offer, 'f' FROM catalog_raw_text),
c AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM v),
f AS (
  SELECT *, value IS NOT NULL AND NOT (CASE WHEN kind = 'n'
      THEN regexp_full_match(t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)')
      ELSE lower(t) IN ('1', 'true', 't', 'yes', 'y', '0', 'false', 'f', 'no', 'n') END) AS failed
  FROM c)
SELECT snapshot, column_name, count(value) AS present_count, count(*) FILTER (WHERE failed) AS failed_count,
       min(CASE WHEN failed THEN value END) AS example
FROM f GROUP BY snapshot, column_name
