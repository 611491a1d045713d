-- age spend totals stream: reference result of the job of the same name (DuckDB).
WITH
ob AS (SELECT result_key, CAST(coalesce(max(CASE WHEN regexp_matches(result_value, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(result_value) AS DECIMAL(28,10)) END), 0) AS DECIMAL(38,10)) AS total
  FROM result_store
  GROUP BY result_key),
a AS (SELECT uid, CAST(coalesce(min(age), 0) AS INTEGER) AS age
  FROM user_dim
  GROUP BY uid),
bd AS (SELECT 'buy+' || CAST(coalesce(a.age, 0) AS VARCHAR) AS result_key, CAST(sum(amount) AS DECIMAL(38,10)) AS total
  FROM (SELECT key AS uid, CAST(trim(f[2]) AS DECIMAL(28,10)) - CAST(trim(f[3]) AS DECIMAL(28,10)) AS amount FROM (SELECT key, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM (SELECT DISTINCT * FROM order_topic)) WHERE len(f) >= 3 AND regexp_matches(f[2], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(f[3], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')) m
  LEFT JOIN a ON m.uid = a.uid
  GROUP BY 1),
d AS (SELECT *
  FROM ob
  UNION ALL SELECT *
  FROM bd)
SELECT result_key, regexp_replace(regexp_replace(CAST(CAST(sum(total) AS DECIMAL(38,10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS result_value
FROM d
GROUP BY result_key
