-- Runs of consecutive promotion dates per product.
WITH p AS (
  SELECT id, snapshot_date, discount_percentage,
         snapshot_date - CAST(row_number() OVER (PARTITION BY id ORDER BY snapshot_date) AS INTEGER) AS island
  FROM dated_reps WHERE discount_percentage > 0)
SELECT id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max(discount_percentage) AS max_discount
FROM p GROUP BY id, island
