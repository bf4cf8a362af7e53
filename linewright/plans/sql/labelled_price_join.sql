-- The name and price join labelled name-id, ids ascending, prices descending.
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
joined AS (
  SELECT p.id, n.payload || '-' || p.id AS label, p.payload AS price
  FROM records p JOIN records n ON p.id = n.id AND n.is_name AND NOT p.is_name
)
SELECT row_number() OVER (ORDER BY id, price DESC, label) AS pos, label, price FROM joined
