-- page order attribution: reference result of the job of the same name (DuckDB).
WITH
orr AS (SELECT DISTINCT *
  FROM order_topic),
am AS (SELECT partition, "offset", "timestamp" AS ts, key AS uid, CAST(CAST(trim(f[2]) AS DECIMAL(28,10)) - CAST(trim(f[3]) AS DECIMAL(28,10)) AS DECIMAL(38,10)) AS amount
  FROM (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM orr)
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(f[3], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')),
cl AS (SELECT key AS uid, f[2] AS pid, "timestamp" AS ts, partition, "offset"
  FROM (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM (SELECT DISTINCT * FROM click_topic))
  WHERE len(f) >= 2 AND key <> ''),
cr AS (SELECT am.partition, am."offset", any_value(am.amount) AS amount, max_by(cl.pid, (cl.ts, cl.partition, cl."offset")) AS pid
  FROM am
  LEFT JOIN cl ON am.uid = cl.uid AND cl.ts <= am.ts
  GROUP BY am.partition, am."offset")
SELECT pid, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
FROM cr
GROUP BY pid
