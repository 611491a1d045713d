-- counter table duplicates: reference result of the job of the same name (DuckDB).
SELECT result_key, count(*) AS rows, CAST(min(CASE WHEN regexp_matches(result_value, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(result_value) AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS low, CAST(max(CASE WHEN regexp_matches(result_value, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN CAST(trim(result_value) AS DECIMAL(28,10)) END) AS DECIMAL(38,10)) AS high
FROM result_store
GROUP BY result_key
HAVING count(*) > 1
