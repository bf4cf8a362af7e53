-- Each price record with the newest name of its id that landed no later than the price.
WITH lines AS (
  SELECT 'name_lines' AS source, * FROM name_lines
  UNION ALL BY NAME SELECT 'price_lines' AS source, * FROM price_lines
  UNION ALL BY NAME SELECT 'corrected_lines' AS source, * FROM corrected_lines
),
split AS (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM lines),
records AS (
  SELECT source, line_id, path, byte_offset, landed_at,
         CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[2] ELSE f[1] END AS id,
         CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[1] ELSE f[2] END AS payload,
         regexp_full_match(f[1], '[a-z]+') AS is_name
  FROM split WHERE len(f) >= 2
)
SELECT p.id, n.payload AS name, p.payload AS price, p.landed_at
FROM records p JOIN records n ON n.id = p.id AND n.landed_at <= p.landed_at AND n.is_name AND NOT p.is_name
QUALIFY row_number() OVER (
  PARTITION BY p.source, p.line_id ORDER BY n.landed_at DESC, n.path DESC, n.byte_offset DESC, n.payload DESC
) = 1
