-- net spend per user: reference result of the job of the same name (DuckDB).
WITH
orr AS (SELECT DISTINCT *
  FROM order_topic),
am AS (SELECT partition, "offset", key AS uid, CAST(CAST(trim(f[2]) AS DECIMAL(28,10)) - CAST(trim(f[3]) AS DECIMAL(28,10)) AS DECIMAL(38,10)) AS amount
  FROM (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM orr)
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(f[3], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$'))
SELECT uid, CAST(sum(amount) AS DECIMAL(38,10)) AS amount
FROM am
GROUP BY uid
