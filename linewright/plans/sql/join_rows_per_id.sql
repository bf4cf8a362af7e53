-- Ids ranked by the rows they add to the name-price join.
WITH lines AS (
  SELECT line FROM name_lines UNION ALL SELECT line FROM price_lines
),
split AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM lines),
records AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[2] ELSE f[1] END AS id,
         regexp_full_match(f[1], '[a-z]+') AS is_name
  FROM split WHERE len(f) >= 2
),
per_id AS (
  SELECT id, count(*) FILTER (WHERE is_name) AS n_name_records,
         count(*) FILTER (WHERE NOT is_name) AS n_price_records
  FROM records GROUP BY id
  HAVING count(*) FILTER (WHERE is_name) > 0 AND count(*) FILTER (WHERE NOT is_name) > 0
)
SELECT row_number() OVER (ORDER BY n_name_records * n_price_records DESC, id) AS pos,
       id, n_name_records, n_price_records,
       n_name_records * n_price_records AS joined_rows,
       n_name_records * n_price_records / (SELECT sum(n_name_records * n_price_records) FROM per_id) AS share
FROM per_id
