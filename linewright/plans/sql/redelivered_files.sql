-- Files of the line tables delivered more than once.
WITH lines AS (
  SELECT 'name_lines' AS source, path, landed_at FROM name_lines
  UNION ALL SELECT 'price_lines', path, landed_at FROM price_lines
  UNION ALL SELECT 'pair_lines', path, landed_at FROM pair_lines
  UNION ALL SELECT 'text_lines', path, landed_at FROM text_lines
)
SELECT source, path, count(DISTINCT landed_at) AS deliveries, count(*) AS lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM lines GROUP BY source, path HAVING count(DISTINCT landed_at) > 1
