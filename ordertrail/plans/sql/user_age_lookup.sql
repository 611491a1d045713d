-- user age lookup: reference result of the job of the same name (DuckDB).
SELECT uid, CAST(coalesce(min(age), 0) AS INTEGER) AS age
FROM user_dim
GROUP BY uid
