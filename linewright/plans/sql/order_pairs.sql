-- Pairs ordered by key descending, then value ascending.
WITH split AS (
  SELECT line_id, path, byte_offset, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM pair_lines
),
pairs AS (SELECT f[1] AS key, f[2] AS value FROM split WHERE len(f) >= 2)
SELECT row_number() OVER (ORDER BY key DESC, value) AS pos, key, value FROM pairs
