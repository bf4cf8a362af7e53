-- The 100 most frequent tokens.
WITH tokens AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines
),
counts AS (SELECT word, count(*) AS cnt FROM tokens WHERE word <> '' GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY cnt DESC, word) AS pos, word, cnt FROM counts)
SELECT pos, word, cnt FROM ranked WHERE pos <= 100
