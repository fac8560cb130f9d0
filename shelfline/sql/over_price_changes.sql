-- Changes of current price between consecutive snapshots holding the product.
WITH s AS (
  SELECT id, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date, snapshot) AS previous_date,
         lag(currentPrice) OVER (PARTITION BY id ORDER BY snapshot_date, snapshot) AS old_price,
         currentPrice AS new_price
  FROM dated_reps)
SELECT id, snapshot_date, previous_date, old_price, new_price,
       CASE WHEN old_price IS NULL OR old_price = 0 OR new_price IS NULL THEN NULL
            ELSE CAST(round(CAST(CAST((new_price - old_price) / old_price * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS change_pct
FROM s
WHERE previous_date IS NOT NULL AND old_price IS DISTINCT FROM new_price
