-- hourly page clicks: reference result of the job of the same name (DuckDB).
WITH
r AS (SELECT CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM (SELECT DISTINCT * FROM click_topic)),
t AS (SELECT date_trunc('hour', TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S')) AS hour, f[2] AS pid
  FROM r
  WHERE len(f) >= 2 AND regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
SELECT hour, pid, count(*) AS clicks
FROM t
WHERE hour IS NOT NULL
GROUP BY ALL
