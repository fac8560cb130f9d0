-- Review fact over every snapshot with its export date.
SELECT CAST(regexp_extract(snapshot, '(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS snapshot_date,
       id AS product_id, rating, number_of_reviews, liked, review_density
FROM processed
