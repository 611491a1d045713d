-- key value uid mismatch: reference result of the job of the same name (DuckDB).
WITH
orr AS (SELECT DISTINCT *
  FROM order_topic)
SELECT partition, "offset", key, split_part(value, ',', 1) AS value_uid
FROM orr
WHERE key IS NULL OR key IS DISTINCT
FROM split_part(value, ',', 1)
