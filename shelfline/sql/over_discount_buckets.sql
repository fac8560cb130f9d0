-- Ten-point discount buckets of the newest processed snapshot.
SELECT CASE WHEN discount_percentage IS NULL OR (CAST(discount_percentage AS VARCHAR) IN ('nan', '-nan')) THEN NULL
            ELSE CAST(floor(discount_percentage / 10) * 10 AS INTEGER) END AS bucket,
       count(*) AS row_count
FROM latest_processed GROUP BY 1
