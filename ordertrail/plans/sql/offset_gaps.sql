-- offset gaps: reference result of the job of the same name (DuckDB).
WITH
r AS (SELECT DISTINCT topic, partition, "offset"
  FROM click_topic
  UNION ALL SELECT DISTINCT topic, partition, "offset"
  FROM order_topic)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing
FROM r
GROUP BY topic, partition
