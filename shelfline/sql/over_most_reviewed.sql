-- The 100 current products with the most reviews.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY number_of_reviews DESC, id) AS INTEGER) AS rank,
         id, brand, name, number_of_reviews, rating
  FROM current WHERE number_of_reviews IS NOT NULL) AS t
WHERE rank <= 100
