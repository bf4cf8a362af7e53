-- .lzo files outside _temporary folders whose .index is missing or empty.
SELECT f.path, f.size AS length
FROM store_files f
WHERE f.path LIKE '%.lzo'
  AND NOT regexp_matches(f.path, '(^|/)_temporary/')
  AND NOT EXISTS (
    SELECT 1 FROM store_files i WHERE i.path = f.path || '.index' AND i.size > 0)
