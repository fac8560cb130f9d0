-- Rows per category and size unit of the newest processed snapshot.
SELECT category, size_unit, count(*) AS row_count, count(size_value) AS with_value_count
FROM latest_processed GROUP BY category, size_unit
