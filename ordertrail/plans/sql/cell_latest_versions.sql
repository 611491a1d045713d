-- cell latest versions: reference result of the job of the same name (DuckDB).
SELECT row_key, family, qualifier, arg_max(value, ts) AS value, max(ts) AS ts
FROM cell_store
GROUP BY ALL
