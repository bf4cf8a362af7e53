-- Each token with the places (file and line start) that hold it, copies of a file counted once.
WITH tokens AS (
  SELECT line_id, path, byte_offset, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines
),
per_row AS (
  SELECT word, path, byte_offset, line_id, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL
)
SELECT word, path, byte_offset, max(n) AS cnt FROM per_row GROUP BY word, path, byte_offset
