-- buyer cohort retention: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
d AS (SELECT *, CASE WHEN regexp_matches(substr(buy_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(buy_time, 1, 10) AS DATE) END AS day
  FROM o),
m AS (SELECT uid, CAST(date_trunc('month', day) AS DATE) AS month, CASE WHEN regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10)) ELSE 0 END AS amount
  FROM d
  WHERE day IS NOT NULL AND uid <> ''),
c AS (SELECT uid, min(month) AS cohort
  FROM m
  GROUP BY uid),
n AS (SELECT cohort, count(*) AS everyone
  FROM c
  GROUP BY cohort)
SELECT cohort, month, count(DISTINCT uid) AS buyers, count(DISTINCT uid) / any_value(everyone) AS share, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
FROM m
JOIN c USING (uid)
JOIN n USING (cohort)
GROUP BY cohort, month
