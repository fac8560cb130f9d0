-- Terms of current products with their counts and BM25 weights.
WITH words AS (
  SELECT id, list_transform(regexp_extract_all(concat_ws(chr(10), brand, category, name, details, ingredients), '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)) AS terms
  FROM current),
sizes AS (SELECT count(*) AS products, avg(len(terms)) AS mean FROM words),
postings AS (
  SELECT term, id, length, count(*) AS term_count FROM (SELECT id, len(terms) AS length, unnest(terms) AS term FROM words) AS t GROUP BY ALL),
held AS (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM postings)
SELECT term, id, term_count,
       ln(1 + (products - n + 0.5) / (n + 0.5)) * 2.2 * term_count / (term_count + 0.3 + 0.9 * length / mean) AS weight
FROM held, sizes
