-- click pages from messages: reference result of the job of the same name (DuckDB).
WITH
cr AS (SELECT DISTINCT *
  FROM click_topic),
pg AS (SELECT partition, "offset", f[2] AS pid
  FROM (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM cr)
  WHERE len(f) >= 2)
SELECT *
FROM pg
