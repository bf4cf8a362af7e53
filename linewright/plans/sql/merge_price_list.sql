-- Each id's newest name and newest price, for ids that have both.
WITH lines AS (
  SELECT path, byte_offset, landed_at, line FROM name_lines
  UNION ALL
  SELECT path, byte_offset, landed_at, line FROM price_lines
),
split AS (
  SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM lines
),
records AS (
  SELECT *, regexp_full_match(f[1], '[a-z]+') AS is_name FROM split WHERE len(f) >= 2
),
ranked AS (
  SELECT CASE WHEN is_name THEN f[2] ELSE f[1] END AS id,
         CASE WHEN is_name THEN f[1] ELSE f[2] END AS payload,
         is_name, landed_at, path, byte_offset
  FROM records
),
newest AS (
  SELECT id, is_name, payload FROM ranked
  QUALIFY row_number() OVER (
    PARTITION BY id, is_name ORDER BY landed_at DESC, path DESC, byte_offset DESC, payload DESC) = 1
)
SELECT n.id, n.payload AS name, p.payload AS price
FROM newest n JOIN newest p ON n.id = p.id AND n.is_name AND NOT p.is_name
