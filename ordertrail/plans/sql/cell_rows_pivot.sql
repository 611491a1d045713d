-- cell rows pivot: reference result of the job of the same name (DuckDB).
WITH
e AS (SELECT row_key, qualifier, arg_max(value, ts) AS value
  FROM cell_store
  WHERE family = 'cf1'
  GROUP BY ALL)
SELECT row_key, max(value) FILTER (WHERE qualifier = 'uid') AS uid, max(value) FILTER (WHERE qualifier = 'age') AS age, max(value) FILTER (WHERE qualifier = 'sex') AS sex, max(value) FILTER (WHERE qualifier = 'active_date') AS active_date, max(value) FILTER (WHERE qualifier = 'limit') AS "limit", max(value) FILTER (WHERE qualifier = 'buy_time') AS buy_time, max(value) FILTER (WHERE qualifier = 'price') AS price, max(value) FILTER (WHERE qualifier = 'qty') AS qty, max(value) FILTER (WHERE qualifier = 'cate_id') AS cate_id, max(value) FILTER (WHERE qualifier = 'discount') AS discount
FROM e
GROUP BY row_key
