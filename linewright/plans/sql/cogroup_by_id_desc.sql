-- Every record, ids descending then payload ascending.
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
)
SELECT row_number() OVER (ORDER BY id DESC, payload) AS pos, id, payload FROM records
