-- buyer rfm scores: reference result of the job of the same name (DuckDB).
WITH
o AS (SELECT file, line_no, f[1] AS uid, f[2] AS buy_time, f[3] AS price, f[4] AS qty, f[5] AS cate_id, f[6] AS discount
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM order_lines WHERE line_no > 0)
  WHERE len(f) >= 6),
d AS (SELECT *, CASE WHEN regexp_matches(substr(buy_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(buy_time, 1, 10) AS DATE) END AS day
  FROM o),
b AS (SELECT uid, max(day) AS last_day, count(*) AS orders, CAST(sum(CAST(trim(price) AS DECIMAL(28,10)) - CAST(trim(discount) AS DECIMAL(28,10))) AS DECIMAL(38,10)) AS amount
  FROM d
  WHERE day IS NOT NULL AND uid <> '' AND regexp_matches(price, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(discount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
  GROUP BY uid)
SELECT uid, last_day, orders, amount,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM b
