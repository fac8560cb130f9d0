-- Current products outside their category's 1.5 x IQR fences (quartiles at position ceil(q*n)).
WITH r AS (
  SELECT category, currentPrice,
         row_number() OVER (PARTITION BY category ORDER BY currentPrice) AS pos,
         count(*) OVER (PARTITION BY category) AS n
  FROM current),
q AS (
  SELECT category,
         max(CASE WHEN pos = CAST(ceil(n * 0.25) AS BIGINT) THEN currentPrice END) AS q1,
         max(CASE WHEN pos = CAST(ceil(n * 0.75) AS BIGINT) THEN currentPrice END) AS q3
  FROM r GROUP BY category),
s AS (
  SELECT c.category, c.id, c.name, c.currentPrice, q.q1, q.q3,
         CASE WHEN c.currentPrice > q.q3 + (q.q3 - q.q1) * 1.5 THEN 'high'
              WHEN c.currentPrice < q.q1 - (q.q3 - q.q1) * 1.5 THEN 'low' END AS side
  FROM current AS c JOIN q ON c.category = q.category)
SELECT * FROM s WHERE side IS NOT NULL
