-- Reviews and loves on each product's first and last snapshot.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date, snapshot) AS rn FROM dated_reps) AS t WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, snapshot DESC) AS rn FROM dated_reps) AS t WHERE rn = 1)
SELECT f.id, f.snapshot_date AS first_date, l.snapshot_date AS last_date,
       f.number_of_reviews AS first_reviews, l.number_of_reviews AS last_reviews,
       l.number_of_reviews - f.number_of_reviews AS review_gain,
       f.liked AS first_liked, l.liked AS last_liked
FROM f JOIN l USING (id)
