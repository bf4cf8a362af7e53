-- One row per token of the prose lines.
WITH tokens AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines
)
SELECT word FROM tokens WHERE word <> ''
