-- Lines of the store's .txt files outside _temporary folders: LF, CR or CRLF end
-- a line, a final line end adds none, a leading byte-order mark is dropped.
WITH files AS (
  SELECT path, regexp_replace(decode(content), '^' || chr(65279), '') AS text
  FROM store_files
  WHERE path LIKE '%.txt' AND NOT regexp_matches(path, '(^|/)_temporary/')
)
SELECT path,
       unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
FROM files
WHERE text <> ''
