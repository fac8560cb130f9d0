-- Per-brand summary of the newest processed snapshot.
SELECT brand, count(DISTINCT id) AS product_count, count(*) AS row_count, avg(rating) AS avg_rating,
       sum(number_of_reviews) AS total_reviews, avg(discount_percentage) AS avg_discount,
       CAST(count(*) FILTER (WHERE exclusive) AS DOUBLE) / nullif(count(exclusive), 0) AS exclusive_share
FROM latest_processed GROUP BY brand
