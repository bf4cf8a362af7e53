-- Every place of every phrase, by comparing it with each stretch of as many tokens.
WITH lines AS (
  SELECT path, byte_offset, line_id,
         list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda t: t <> '') AS tokens
  FROM text_lines
),
asked AS (
  SELECT phrase_id, list_filter(regexp_split_to_array(phrase, '[ \t\n\r\f]+'), lambda t: t <> '') AS words
  FROM phrases
),
counted AS (
  SELECT phrase_id, path, byte_offset,
         len(list_filter(range(1, len(tokens) - len(words) + 2), lambda i: tokens[i : i + len(words) - 1] = words)) AS cnt
  FROM asked JOIN lines ON len(words) > 0 AND list_has_all(tokens, words)
)
SELECT phrase_id, path, byte_offset, max(cnt) AS cnt FROM counted GROUP BY ALL HAVING max(cnt) > 0
