-- cells by key range: reference result of the job of the same name (DuckDB).
WITH
u AS (SELECT file, line_no, f[1] AS uid, f[2] AS age, f[3] AS sex, f[4] AS active_date, f[5] AS "limit"
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM user_lines)
  WHERE len(f) >= 5),
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
j AS (SELECT u.uid, u.age, u.sex, u.active_date, u."limit", o.buy_time, o.price, o.qty, o.cate_id, o.discount
  FROM u
  JOIN o ON u.uid = o.uid),
k AS (SELECT *, row_number() OVER (ORDER BY uid, buy_time, price, qty, cate_id, discount, age, sex, active_date, "limit") - 1 AS idx
  FROM j),
r AS (SELECT uid || '-' || buy_time || '-' || printf('%09d', idx) AS row_key, *
  FROM k),
x AS (SELECT row_key, 'cf1' AS family, qualifier, value
  FROM (UNPIVOT (SELECT row_key, active_date, age, buy_time, cate_id, discount, "limit", price, qty, sex, uid FROM r) ON active_date, age, buy_time, cate_id, discount, "limit", price, qty, sex, uid INTO NAME qualifier VALUE value))
SELECT *, CAST((row_key >= '2')::INT + (row_key >= '5')::INT + (row_key >= '8')::INT AS INTEGER) AS region
FROM x
