-- skewed keys: reference result of the job of the same name (DuckDB).
WITH
c AS (SELECT file, line_no, f[1] AS uid, f[2] AS click_time, f[3] AS pid
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3),
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
k AS (SELECT 'click_pid' AS kind, pid AS key
  FROM c
  UNION ALL SELECT 'click_uid', uid
  FROM c
  UNION ALL SELECT 'order_uid', uid
  FROM o),
p AS (SELECT kind, key, count(*) AS rows
  FROM k
  GROUP BY ALL),
t AS (SELECT kind, sum(rows) AS total
  FROM p
  GROUP BY kind)
SELECT kind, key, rows, CAST(rows AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM p
JOIN t USING (kind)
WHERE CAST(rows AS DOUBLE) / CAST(total AS DOUBLE) >= 0.01
