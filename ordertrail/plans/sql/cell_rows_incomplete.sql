-- cell rows incomplete: reference result of the job of the same name (DuckDB).
WITH
p AS (SELECT row_key, list_distinct(list(qualifier) FILTER (WHERE family = 'cf1' AND qualifier IN ('active_date', 'age', 'buy_time', 'cate_id', 'discount', 'limit', 'price', 'qty', 'sex', 'uid'))) AS have
  FROM cell_store
  GROUP BY row_key)
SELECT row_key, CAST(len(have) AS INTEGER) AS present, list_sort(list_filter(['active_date', 'age', 'buy_time', 'cate_id', 'discount', 'limit', 'price', 'qty', 'sex', 'uid'], lambda q: NOT list_contains(have, q))) AS missing
FROM p
WHERE len(have) < 10
