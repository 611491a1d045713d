-- repeated lines: reference result of the job of the same name (DuckDB).
SELECT 'user' AS source, line, count(*) AS copies
FROM user_lines
GROUP BY line
HAVING count(*) > 1
UNION ALL SELECT 'order', line, count(*)
FROM order_lines
WHERE line_no > 0
GROUP BY line
HAVING count(*) > 1
UNION ALL SELECT 'click', line, count(*)
FROM click_lines
WHERE line_no > 0
GROUP BY line
HAVING count(*) > 1
