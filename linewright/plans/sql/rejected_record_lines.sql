-- Name and price lines that do not parse into a record.
WITH lines AS (
  SELECT 'name_lines' AS source, line_id, path, byte_offset, line FROM name_lines
  UNION ALL
  SELECT 'price_lines' AS source, line_id, path, byte_offset, line FROM price_lines
)
SELECT source, line_id, path, byte_offset, line FROM lines
WHERE line IS NULL OR len(string_split(regexp_replace(line, ' +$', ''), ' ')) < 2
