-- Ids with prices and no name, and the named ids at edit distance 1.
WITH lines AS (
  SELECT 'name_lines' AS source, line_id, line FROM name_lines
  UNION ALL
  SELECT 'price_lines' AS source, line_id, line FROM price_lines
),
split AS (
  SELECT source, line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM lines
),
records AS (
  SELECT source, line_id,
         CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[2] ELSE f[1] END AS id,
         CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[1] ELSE f[2] END AS payload,
         regexp_full_match(f[1], '[a-z]+') AS is_name
  FROM split WHERE len(f) >= 2
),
named AS (SELECT DISTINCT id FROM records WHERE is_name),
orphans AS (SELECT id, count(*) AS n_prices FROM records WHERE id NOT IN (SELECT id FROM named) GROUP BY id)
SELECT o.id, n.id AS candidate, o.n_prices
FROM orphans o JOIN named n ON abs(length(o.id) - length(n.id)) <= 1
WHERE levenshtein(o.id, n.id) = 1
