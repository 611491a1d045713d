-- replayed file totals: reference result of the job of the same name (DuckDB).
WITH
ob AS (SELECT result_key, CAST(coalesce(max(CASE WHEN regexp_matches(result_value, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(result_value) AS DECIMAL(28,10)) END), 0) AS DECIMAL(38,10)) AS total
  FROM result_store
  GROUP BY result_key),
c AS (SELECT file, line_no, f[1] AS uid, f[2] AS click_time, f[3] AS pid
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3),
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
a AS (SELECT uid, CAST(coalesce(min(age), 0) AS INTEGER) AS age
  FROM user_dim
  GROUP BY uid),
cd AS (SELECT 'click+' || pid AS result_key, CAST(count(*) AS DECIMAL(38,10)) AS total
  FROM c
  GROUP BY 1),
bd AS (SELECT 'buy+' || CAST(coalesce(a.age, 0) AS VARCHAR) AS result_key, CAST(sum(CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10))) AS DECIMAL(38,10)) AS total
  FROM o
  LEFT JOIN a ON o.uid = a.uid
  WHERE regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
  GROUP BY 1),
d AS (SELECT *
  FROM ob
  UNION ALL SELECT *
  FROM cd
  UNION ALL SELECT *
  FROM bd)
SELECT result_key, regexp_replace(regexp_replace(CAST(CAST(sum(total) AS DECIMAL(38,10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS result_value
FROM d
GROUP BY result_key
