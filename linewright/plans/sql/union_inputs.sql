-- Both line tables as one input, labelled with their source.
SELECT 'name_lines' AS source, line_id, path, byte_offset, line, landed_at FROM name_lines
UNION ALL
SELECT 'price_lines' AS source, line_id, path, byte_offset, line, landed_at FROM price_lines
