-- click lines parsed: reference result of the job of the same name (DuckDB).
WITH
c AS (SELECT file, line_no, f[1] AS uid, f[2] AS click_time, f[3] AS pid
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM click_lines WHERE line_no > 0)
  WHERE len(f) >= 3)
SELECT *
FROM c
