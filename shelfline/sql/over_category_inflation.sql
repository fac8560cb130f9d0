-- Chained geometric mean of the price changes of the same products, per category and day.
WITH priced AS (
  SELECT id, regexp_replace(category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS category, snapshot_date, snapshot, currentPrice
  FROM dated_reps WHERE currentPrice > 0),
steps AS (
  SELECT *, ln(currentPrice / lag(currentPrice) OVER (PARTITION BY category, id ORDER BY snapshot_date, snapshot)) AS step FROM priced),
days AS (
  SELECT category, snapshot_date, count(step) AS matched_count, coalesce(avg(step), 0) AS moved FROM steps GROUP BY ALL)
SELECT category, snapshot_date, matched_count, exp(moved) AS price_change,
       100 * exp(sum(moved) OVER (PARTITION BY category ORDER BY snapshot_date)) AS price_index
FROM days
