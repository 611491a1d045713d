-- orders without user: reference result of the job of the same name (DuckDB).
WITH
u AS (SELECT file, line_no, f[1] AS uid, f[2] AS age, f[3] AS sex, f[4] AS active_date, f[5] AS "limit"
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM user_lines)
  WHERE len(f) >= 5),
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6)
SELECT file, line_no, uid, buy_time
FROM o
WHERE uid NOT IN (SELECT uid
  FROM u)
