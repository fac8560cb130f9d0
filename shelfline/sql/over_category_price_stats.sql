-- Price statistics per category with the lower median (position ceil(n/2)).
WITH r AS (
  SELECT category, currentPrice,
         row_number() OVER (PARTITION BY category ORDER BY currentPrice) AS pos,
         count(*) OVER (PARTITION BY category) AS n
  FROM processed)
SELECT category, count(*) AS row_count, min(currentPrice) AS min_price, max(currentPrice) AS max_price,
       avg(currentPrice) AS avg_price,
       max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN currentPrice END) AS median_price
FROM r GROUP BY category
