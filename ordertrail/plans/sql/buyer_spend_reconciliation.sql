-- buyer spend reconciliation: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT f[1] AS uid, f[3] AS price, f[6] AS discount
  FROM (SELECT CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
fo AS (SELECT uid, count(*) AS n, sum(CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10))) AS a
  FROM o
  WHERE regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
  GROUP BY uid),
tp AS (SELECT key AS uid, count(*) AS n, sum(CAST(trim(f[2]) AS DECIMAL(28,10)) - CAST(trim(f[3]) AS DECIMAL(28,10))) AS a
  FROM (SELECT key, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM (SELECT DISTINCT * FROM order_topic))
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(f[3], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
  GROUP BY key)
SELECT coalesce(fo.uid, tp.uid) AS uid, coalesce(fo.n, 0) AS file_orders, CAST(coalesce(fo.a, 0) AS DECIMAL(38,10)) AS file_amount, coalesce(tp.n, 0) AS topic_orders, CAST(coalesce(tp.a, 0) AS DECIMAL(38,10)) AS topic_amount, CAST(coalesce(tp.a, 0) - coalesce(fo.a, 0) AS DECIMAL(38,10)) AS amount_difference
FROM fo
FULL JOIN tp ON fo.uid = tp.uid
WHERE coalesce(fo.uid, tp.uid) IS NOT NULL AND coalesce(fo.uid, tp.uid) <> ''
