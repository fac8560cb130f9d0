-- Type-2 versions of tracked product attributes.
WITH s AS (
  SELECT *, lag(struct_pack(brand, category, name, size_value, size_unit, currentPrice, originalPrice))
              OVER (PARTITION BY id ORDER BY snapshot_date, snapshot) AS prev,
            row_number() OVER (PARTITION BY id ORDER BY snapshot_date, snapshot) AS k
  FROM dated_reps),
v AS (
  SELECT * FROM s
  WHERE k = 1 OR prev IS DISTINCT FROM struct_pack(brand, category, name, size_value, size_unit, currentPrice, originalPrice))
SELECT id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) IS NULL AS is_current,
       brand, category, name, size_value, size_unit, currentPrice, originalPrice
FROM v
