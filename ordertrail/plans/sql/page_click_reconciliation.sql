-- page click reconciliation: reference result of the job of the same name (DuckDB).
WITH
c AS (SELECT f[3] AS pid
  FROM (SELECT CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3),
fc AS (SELECT pid, count(*) AS n
  FROM c
  GROUP BY pid),
tc AS (SELECT f[2] AS pid, count(*) AS n
  FROM (SELECT CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM (SELECT DISTINCT * FROM click_topic))
  WHERE len(f) >= 2
  GROUP BY 1)
SELECT coalesce(fc.pid, tc.pid) AS pid, coalesce(fc.n, 0) AS file_clicks, coalesce(tc.n, 0) AS topic_clicks, coalesce(tc.n, 0) - coalesce(fc.n, 0) AS difference
FROM fc
FULL JOIN tc ON fc.pid = tc.pid
