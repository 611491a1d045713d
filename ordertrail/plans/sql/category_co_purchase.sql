-- category co purchase: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
uc AS (SELECT DISTINCT uid, cate_id
  FROM o)
SELECT a.cate_id AS cate_a, b.cate_id AS cate_b, count(*) AS users
FROM uc a
JOIN uc b ON a.uid = b.uid AND a.cate_id < b.cate_id
GROUP BY ALL
HAVING count(*) >= 2
