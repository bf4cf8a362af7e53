-- Per id, the first record of a letter-first order paired with every later record.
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
ranked AS (
  SELECT payload,
         row_number() OVER w AS rn,
         first_value(payload) OVER w AS head
  FROM records
  WINDOW w AS (PARTITION BY id
               ORDER BY CASE WHEN regexp_matches(payload, '^\p{L}') THEN 0 ELSE 1 END,
                        payload, source, line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT head AS name, payload AS price FROM ranked WHERE rn > 1
