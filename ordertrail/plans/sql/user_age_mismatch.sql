-- user age mismatch: reference result of the job of the same name (DuckDB).
WITH
u AS (SELECT file, line_no, f[1] AS uid, f[2] AS age, f[3] AS sex, f[4] AS active_date, f[5] AS "limit"
  FROM (SELECT file, line_no, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM user_lines)
  WHERE len(f) >= 5),
f AS (SELECT uid, min(CASE WHEN regexp_matches(age, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(age) AS INTEGER) END) AS file_age
  FROM u
  GROUP BY uid),
d AS (SELECT uid, CAST(min(age) AS INTEGER) AS dim_age
  FROM user_dim
  GROUP BY uid)
SELECT f.uid, file_age, dim_age
FROM f
JOIN d ON f.uid = d.uid
WHERE file_age IS NOT NULL AND dim_age IS NOT NULL AND file_age <> dim_age
