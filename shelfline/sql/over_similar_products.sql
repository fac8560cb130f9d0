-- All pairs of current products of one category, ranked by the overlap of their ingredients.
WITH t AS (
  SELECT id, category, regexp_replace(lower(ingredients), '^-+', '') AS s FROM current WHERE ingredients IS NOT NULL),
u AS (SELECT id, category, CASE WHEN contains(s, ':') THEN regexp_replace(s, '^[^:]*:', '') ELSE s END AS s FROM t),
p AS (SELECT DISTINCT id, category, rtrim(trim(unnest(string_split(s, ',')), ' '), '.') AS item FROM u),
sets AS (SELECT id, category, list_sort(list(item)) AS items FROM p WHERE item <> '' GROUP BY id, category),
real_sets AS (SELECT * FROM sets WHERE items <> ['unknown']),
pairs AS (
  SELECT a.id, b.id AS similar_id, len(list_intersect(a.items, b.items)) AS common, len(a.items) + len(b.items) AS total
  FROM real_sets a JOIN real_sets b ON a.category = b.category AND a.id <> b.id),
ranked AS (
  SELECT id, similar_id, common / (total - common) AS similarity,
         row_number() OVER (PARTITION BY id ORDER BY common / (total - common) DESC, similar_id) AS rank
  FROM pairs WHERE common > 0)
SELECT id, rank, similar_id, similarity FROM ranked WHERE rank <= 5
