-- The published newest processed snapshot: its dataset name and row count.
SELECT 'processed_' || max(snapshot) AS dataset, count(*) AS row_count FROM latest_processed
