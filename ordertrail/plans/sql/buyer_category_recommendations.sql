-- buyer category recommendations: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
b AS (SELECT DISTINCT uid, cate_id
  FROM o
  WHERE uid <> '' AND cate_id <> ''),
n AS (SELECT cate_id, count(*) AS n
  FROM b
  GROUP BY cate_id),
c AS (SELECT x.cate_id AS has, y.cate_id AS other, count(*) AS common
  FROM b x
  JOIN b y ON x.uid = y.uid AND x.cate_id <> y.cate_id
  GROUP BY 1, 2),
s AS (SELECT has, other, common / sqrt(h.n * t.n) AS similarity
  FROM c
  JOIN n h ON h.cate_id = has
  JOIN n t ON t.cate_id = other),
r AS (SELECT uid, other AS cate_id, round(sum(similarity), 9) AS score
  FROM b
  JOIN s ON has = b.cate_id
  GROUP BY uid, other),
k AS (SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, cate_id) AS rank, cate_id, score
  FROM r
  ANTI JOIN b USING (uid, cate_id))
SELECT *
FROM k
WHERE rank <= 5
