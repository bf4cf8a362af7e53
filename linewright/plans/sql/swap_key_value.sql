-- Word counts re-keyed by count.
WITH tokens AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines
),
counts AS (SELECT word, count(*) AS cnt FROM tokens WHERE word <> '' GROUP BY word)
SELECT cnt AS key, word AS value FROM counts
