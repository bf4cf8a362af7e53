-- Per named id: price record count and the smallest and largest numeric price.
WITH lines AS (
  SELECT line FROM name_lines UNION ALL SELECT line FROM price_lines
),
split AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM lines),
records AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[2] ELSE f[1] END AS id,
         CASE WHEN regexp_full_match(f[1], '[a-z]+') THEN f[1] ELSE f[2] END AS payload,
         regexp_full_match(f[1], '[a-z]+') AS is_name
  FROM split WHERE len(f) >= 2
),
names AS (
  SELECT id, payload AS name, count(*) AS n_name_records FROM records WHERE is_name GROUP BY id, payload
),
prices AS (
  SELECT id, count(*) AS n_prices,
         count(*) FILTER (WHERE regexp_full_match(payload, '[0-9]+')) AS n_numeric,
         arg_min(digits, lpad(length(digits)::VARCHAR, 9, '0') || digits) AS min_price,
         arg_max(digits, lpad(length(digits)::VARCHAR, 9, '0') || digits) AS max_price
  FROM (SELECT *, CASE WHEN regexp_full_match(payload, '[0-9]+') THEN regexp_replace(payload, '^0+([0-9])', '\1') END AS digits
        FROM records WHERE NOT is_name)
  GROUP BY id
)
SELECT n.id, n.name, n.n_name_records, p.n_prices, p.n_numeric, p.min_price, p.max_price
FROM names n JOIN prices p USING (id)
