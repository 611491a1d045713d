-- age spend share: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
n AS (SELECT *, CAST(CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10)) AS DECIMAL(38,10)) AS amount
  FROM o
  WHERE regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')),
a AS (SELECT uid, CAST(coalesce(min(age), 0) AS INTEGER) AS age
  FROM user_dim
  GROUP BY uid),
s AS (SELECT coalesce(a.age, 0) AS age, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
  FROM n
  LEFT JOIN a ON n.uid = a.uid
  GROUP BY 1)
SELECT age, amount, CASE WHEN sum(amount) OVER () <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS share
FROM s
