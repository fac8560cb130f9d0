-- Rows landed more than 24 hours after the export date, per snapshot.
WITH d AS (
  SELECT snapshot,
         (epoch_us(landed_at) - epoch_us(CAST(CAST(regexp_extract(snapshot, '(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS TIMESTAMP))) / 3600000000.0 AS h
  FROM catalog_raw)
SELECT snapshot, count(*) AS row_count, count(*) FILTER (WHERE h > 24) AS late_row_count, max(h) AS max_delay_hours
FROM d GROUP BY snapshot
