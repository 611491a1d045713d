-- daily net spend: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
n AS (SELECT *, CAST(CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10)) AS DECIMAL(38,10)) AS amount
  FROM o
  WHERE regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$'))
SELECT TRY_CAST(substr(buy_time, 1, 10) AS DATE) AS day, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
FROM n
WHERE regexp_matches(substr(buy_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(substr(buy_time, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1
