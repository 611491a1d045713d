-- order line checks: reference result of the job of the same name (DuckDB).
WITH
s AS (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM order_lines
  WHERE line_no > 0),
r AS (SELECT file, line_no, CASE WHEN len(f) < 6 THEN 'fields' WHEN f[1] = '' THEN 'uid' WHEN NOT ((regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(f[2] AS DATE) IS NOT NULL) OR (regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'buy_time' WHEN NOT regexp_matches(f[3], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN 'price' WHEN NOT regexp_matches(f[6], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN 'discount' WHEN NOT (regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[4]) AS DECIMAL(38,0)) > 0) THEN 'qty' END AS reason
  FROM s)
SELECT *
FROM r
WHERE reason IS NOT NULL
