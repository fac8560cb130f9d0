-- Fact rows of all days that pass the gate, with keys by first passing day and code point.
WITH bad AS (
  SELECT DISTINCT snapshot FROM processed
  WHERE rating < 0 OR rating > 5 OR currentPrice < 0 OR originalPrice < 0),
loaded AS (SELECT * FROM processed WHERE snapshot NOT IN (SELECT snapshot FROM bad)),
b AS (SELECT brand, row_number() OVER (ORDER BY min(snapshot), brand) - 1 AS brand_id FROM loaded GROUP BY brand),
c AS (SELECT category, row_number() OVER (ORDER BY min(snapshot), category) - 1 AS category_id FROM loaded GROUP BY category)
SELECT CAST(regexp_extract(snapshot, '(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS snapshot_date, id AS product_id,
       brand_id, category_id, rating, number_of_reviews, liked, review_density
FROM loaded JOIN b USING (brand) JOIN c USING (category)
