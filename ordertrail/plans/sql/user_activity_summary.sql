-- user activity summary: reference result of the job of the same name (DuckDB).
WITH
c AS (SELECT file, line_no, f[1] AS uid, f[2] AS click_time, f[3] AS pid
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3),
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
e AS (SELECT uid, 1 AS c, 0 AS o, NULL::DECIMAL(38,10) AS amount, CASE WHEN regexp_matches(substr(click_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(click_time, 1, 10) AS DATE) END AS day
  FROM c
  UNION ALL SELECT uid, 0, 1, CASE WHEN regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10)) END, CASE WHEN regexp_matches(substr(buy_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(buy_time, 1, 10) AS DATE) END
  FROM o)
SELECT uid, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,10)) AS amount, min(day) AS first_day, max(day) AS last_day
FROM e
WHERE uid <> ''
GROUP BY uid
