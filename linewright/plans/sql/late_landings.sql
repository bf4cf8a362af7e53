-- Deliveries that landed after the date of their dt= folder.
WITH lines AS (
  SELECT 'name_lines' AS source, path, landed_at FROM name_lines
  UNION ALL SELECT 'price_lines', path, landed_at FROM price_lines
  UNION ALL SELECT 'pair_lines', path, landed_at FROM pair_lines
  UNION ALL SELECT 'text_lines', path, landed_at FROM text_lines
),
deliveries AS (
  SELECT source, path, landed_at, count(*) AS lines FROM lines
  WHERE regexp_matches(path, 'dt=\d{4}-\d{2}-\d{2}')
  GROUP BY source, path, landed_at
)
SELECT source, path, landed_at,
       CAST(date_diff('day', CAST(regexp_extract(path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE),
                      CAST(landed_at AS DATE)) AS INTEGER) AS days_late,
       lines
FROM deliveries
WHERE CAST(landed_at AS DATE) > CAST(regexp_extract(path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)
