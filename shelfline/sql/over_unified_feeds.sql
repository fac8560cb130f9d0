-- Both feeds' processed rows with a bigint id and the feed of origin.
WITH t AS (PROCESSED_TEXT)
SELECT 'export' AS feed, * FROM processed
UNION ALL
SELECT 'text' AS feed, snapshot, landed_at,
       CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '\d+')
            THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id,
       brand, category, name, size, rating, number_of_reviews, liked, currentPrice, originalPrice, URL,
       CASE lower(MarketingFlags) WHEN 'true' THEN true WHEN 'false' THEN false END AS MarketingFlags,
       MarketingFlags_content, options, details, how_to_use, ingredients, online_only, exclusive,
       size_value, size_unit, discount_percentage, review_density
FROM t
