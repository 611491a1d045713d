-- late records: reference result of the job of the same name (DuckDB).
WITH
r AS (SELECT DISTINCT topic, partition, "offset", timestamp
  FROM click_topic
  UNION ALL SELECT DISTINCT topic, partition, "offset", timestamp
  FROM order_topic),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM r)
SELECT topic, partition, "offset", timestamp, epoch_us(prev) - epoch_us(timestamp) AS behind_us
FROM l
WHERE timestamp < prev
