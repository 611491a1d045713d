-- spend per age and sex: reference result of the job of the same name (DuckDB).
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
n AS (SELECT *, CAST(CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10)) AS DECIMAL(38,10)) AS amount
  FROM j
  WHERE regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$'))
SELECT age, sex, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
FROM n
GROUP BY age, sex
