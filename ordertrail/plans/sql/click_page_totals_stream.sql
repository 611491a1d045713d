-- click page totals stream: reference result of the job of the same name (DuckDB).
WITH
ob AS (SELECT result_key, CAST(coalesce(max(CASE WHEN regexp_matches(result_value, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(result_value) AS DECIMAL(28,10)) END), 0) AS DECIMAL(38,10)) AS total
  FROM result_store
  GROUP BY result_key),
cd AS (SELECT 'click+' || f[2] AS result_key, CAST(count(*) AS DECIMAL(38,10)) AS total
  FROM (SELECT CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM (SELECT DISTINCT * FROM click_topic))
  WHERE len(f) >= 2
  GROUP BY 1),
d AS (SELECT *
  FROM ob
  UNION ALL SELECT *
  FROM cd)
SELECT result_key, regexp_replace(regexp_replace(CAST(CAST(sum(total) AS DECIMAL(38,10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS result_value
FROM d
GROUP BY result_key
