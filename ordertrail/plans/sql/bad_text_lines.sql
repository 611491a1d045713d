-- bad text lines: reference result of the job of the same name (DuckDB).
SELECT source, file, line_no, line, CAST(fields AS INTEGER) AS fields
FROM (SELECT 'user' AS source, file, line_no, line, len(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS fields
  FROM user_lines
  UNION ALL SELECT 'order', file, line_no, line, len(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)
  FROM order_lines
  WHERE line_no > 0
  UNION ALL SELECT 'click', file, line_no, line, len(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)
  FROM click_lines
  WHERE line_no > 0)
WHERE fields < CASE source WHEN 'user' THEN 5 WHEN 'order' THEN 6 ELSE 3 END
