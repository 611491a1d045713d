-- page conversion: reference result of the job of the same name (DuckDB).
WITH
c AS (SELECT file, line_no, f[1] AS uid, f[2] AS click_time, f[3] AS pid
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3),
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
cl AS (SELECT DISTINCT pid, uid
  FROM c
  WHERE uid <> ''),
b AS (SELECT DISTINCT uid
  FROM o
  WHERE uid <> '')
SELECT pid, count(*) AS clickers, count(b.uid) AS buyers, CAST(count(b.uid) AS DOUBLE) / count(*) AS rate
FROM cl
LEFT JOIN b USING (uid)
GROUP BY pid
