-- The name and price join over the newest delivery of every file.
WITH lines AS (
  SELECT 'name_lines' AS source, * FROM name_lines
  UNION ALL BY NAME SELECT 'price_lines' AS source, * FROM price_lines
  UNION ALL BY NAME SELECT 'corrected_lines' AS source, * FROM corrected_lines
),
newest AS (SELECT * FROM lines QUALIFY landed_at = max(landed_at) OVER (PARTITION BY path)),
split AS (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM newest),
records AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[2] ELSE f[1] END AS id,
         CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[1] ELSE f[2] END AS payload,
         regexp_full_match(f[1], '[a-z]+') AS is_name
  FROM split WHERE len(f) >= 2
)
SELECT p.id, n.payload AS name, p.payload AS price
FROM records p JOIN records n ON n.id = p.id AND n.is_name AND NOT p.is_name
