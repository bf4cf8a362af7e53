-- Lines of a delivered file whose successor does not start one LF after them.
WITH lines AS (
  SELECT 'name_lines' AS source, path, landed_at, byte_offset, line FROM name_lines
  UNION ALL SELECT 'price_lines', path, landed_at, byte_offset, line FROM price_lines
  UNION ALL SELECT 'pair_lines', path, landed_at, byte_offset, line FROM pair_lines
  UNION ALL SELECT 'text_lines', path, landed_at, byte_offset, line FROM text_lines
),
expected AS (
  SELECT DISTINCT source, path, landed_at, byte_offset,
         byte_offset + octet_length(encode(line)) + 1 AS next_offset
  FROM lines
),
last AS (
  SELECT source, path, landed_at, max(byte_offset) AS last_offset FROM lines
  GROUP BY source, path, landed_at
)
SELECT e.source, e.path, e.landed_at, e.byte_offset, e.next_offset
FROM expected e JOIN last l USING (source, path, landed_at)
WHERE e.byte_offset < l.last_offset
  AND NOT EXISTS (
    SELECT 1 FROM lines x
    WHERE x.source = e.source AND x.path = e.path AND x.landed_at = e.landed_at
      AND x.byte_offset = e.next_offset)
