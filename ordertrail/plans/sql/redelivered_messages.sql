-- redelivered messages: reference result of the job of the same name (DuckDB).
SELECT topic, partition, "offset", count(*) AS copies
FROM click_topic
GROUP BY ALL
HAVING count(*) > 1
UNION ALL SELECT topic, partition, "offset", count(*)
FROM order_topic
GROUP BY ALL
HAVING count(*) > 1
