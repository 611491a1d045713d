-- conflicting user records: reference result of the job of the same name (DuckDB).
WITH
u AS (SELECT file, line_no, f[1] AS uid, f[2] AS age, f[3] AS sex, f[4] AS active_date, f[5] AS "limit"
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM user_lines)
  WHERE len(f) >= 5)
SELECT uid, count(DISTINCT (uid, age, sex, active_date, "limit")) AS records, count(*) AS lines
FROM u
GROUP BY uid
HAVING count(DISTINCT (uid, age, sex, active_date, "limit")) >= 2
