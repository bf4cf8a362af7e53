-- Tab-separated pair lines split into key and value.
WITH split AS (
  SELECT line_id, path, byte_offset, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM pair_lines
),
pairs AS (SELECT f[1] AS key, f[2] AS value FROM split WHERE len(f) >= 2)
SELECT key, value FROM pairs
