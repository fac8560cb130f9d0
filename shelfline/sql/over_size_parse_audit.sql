-- Each distinct size text with its parsed value and unit.
SELECT size, size_value, size_unit, count(*) AS row_count
FROM processed WHERE size IS NOT NULL GROUP BY size, size_value, size_unit
