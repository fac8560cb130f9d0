-- Category dimension of the newest snapshot: dense keys in code-point order, null last.
SELECT category_name, CAST(row_number() OVER (ORDER BY category_name NULLS LAST) - 1 AS BIGINT) AS category_id
FROM (SELECT DISTINCT lower(trim(category, ' ')) AS category_name FROM latest_processed) AS d
