-- Ten best-rated current products per category.
SELECT * FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY rating DESC, number_of_reviews DESC NULLS LAST, id) AS INTEGER) AS rank,
         id, name, rating, number_of_reviews
  FROM current) AS t
WHERE rank <= 10
