-- user dim duplicates: reference result of the job of the same name (DuckDB).
SELECT uid, count(*) AS rows, count(DISTINCT age) AS ages, CAST(min(age) AS INTEGER) AS low_age, CAST(max(age) AS INTEGER) AS high_age
FROM user_dim
GROUP BY uid
HAVING count(*) > 1
