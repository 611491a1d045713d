-- click sessions: reference result of the job of the same name (DuckDB).
WITH
c AS (SELECT file, line_no, f[1] AS uid, f[2] AS click_time, f[3] AS pid
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3),
t AS (SELECT *, CASE WHEN regexp_matches(click_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(TRY_STRPTIME(click_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS ts
  FROM c
  WHERE uid <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM t
  WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY ts, file, line_no)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY uid ORDER BY ts, file, line_no ROWS UNBOUNDED PRECEDING) AS sid
  FROM g)
SELECT uid, min(ts) AS start, max(ts) AS "end", count(*) AS clicks, count(DISTINCT pid) AS pages
FROM s
GROUP BY uid, sid
