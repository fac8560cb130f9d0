-- Review fact: one row per processed row of the newest snapshot.
SELECT id AS product_id, rating, number_of_reviews, liked, review_density FROM latest_processed
