-- message echo: reference result of the job of the same name (DuckDB).
SELECT topic, partition, "offset", coalesce(key, 'null') || ':' || coalesce(value, 'null') AS line
FROM click_topic
UNION ALL SELECT topic, partition, "offset", coalesce(key, 'null') || ':' || coalesce(value, 'null')
FROM order_topic
