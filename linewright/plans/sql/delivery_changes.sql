-- How often each line occurs in a later delivery of a file, less how often it did in the one before.
WITH lines AS (
  SELECT 'name_lines' AS source, * FROM name_lines
  UNION ALL BY NAME SELECT 'price_lines' AS source, * FROM price_lines
  UNION ALL BY NAME SELECT 'corrected_lines' AS source, * FROM corrected_lines
),
counts AS (SELECT path, landed_at, line, count(*) AS n FROM lines GROUP BY ALL),
deliveries AS (
  SELECT path, landed_at, lag(landed_at) OVER (PARTITION BY path ORDER BY landed_at) AS before
  FROM (SELECT DISTINCT path, landed_at FROM lines)
),
own AS (SELECT path, landed_at, line, n FROM counts JOIN deliveries USING (path, landed_at) WHERE before IS NOT NULL),
earlier AS (
  SELECT d.path, d.landed_at, c.line, c.n FROM deliveries d JOIN counts c ON c.path = d.path AND c.landed_at = d.before
)
SELECT path, landed_at, line, coalesce(own.n, 0) - coalesce(earlier.n, 0) AS diff
FROM own FULL JOIN earlier USING (path, landed_at, line)
WHERE coalesce(own.n, 0) <> coalesce(earlier.n, 0)
