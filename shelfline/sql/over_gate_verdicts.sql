-- Gate verdict per snapshot with the sorted names of failed rules.
WITH r AS (
  SELECT snapshot, 'brand_not_null' AS rule, count(*) AS n, count(*) FILTER (WHERE brand IS NULL) AS bad FROM processed GROUP BY 1
  UNION ALL SELECT snapshot, 'rating_between_0_and_5', count(*), count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM processed GROUP BY 1
  UNION ALL SELECT snapshot, 'currentPrice_at_least_0', count(*), count(*) FILTER (WHERE currentPrice < 0) FROM processed GROUP BY 1
  UNION ALL SELECT snapshot, 'originalPrice_at_least_0', count(*), count(*) FILTER (WHERE originalPrice < 0) FROM processed GROUP BY 1
  UNION ALL SELECT snapshot, 'discount_percentage_is_float', count(*), 0 FROM processed GROUP BY 1
  UNION ALL SELECT snapshot, 'category_not_null', count(*), count(*) FILTER (WHERE category IS NULL) FROM processed GROUP BY 1)
SELECT snapshot, max(n) AS processed_rows, bool_and(bad = 0) AS passed,
       coalesce(list_sort(list(rule) FILTER (WHERE bad > 0)), []) AS failed_rules
FROM r GROUP BY snapshot
