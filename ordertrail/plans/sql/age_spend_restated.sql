-- age spend restated: reference result of the job of the same name (DuckDB).
WITH
orr AS (SELECT DISTINCT *
  FROM order_topic),
am AS (SELECT partition, "offset", "timestamp" AS ts, key AS uid, CAST(CAST(trim(f[2]) AS DECIMAL(28,10)) - CAST(trim(f[3]) AS DECIMAL(28,10)) AS DECIMAL(38,10)) AS amount
  FROM (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM orr)
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') AND regexp_matches(f[3], '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')),
a AS (SELECT uid, CAST(coalesce(min(age), 0) AS INTEGER) AS age
  FROM user_dim
  GROUP BY uid),
h AS (SELECT am.partition, am."offset", any_value(am.uid) AS uid, any_value(am.amount) AS amount, max_by(coalesce(c.age, 0), (c.changed_at, c.change_id)) FILTER (WHERE c.change_id IS NOT NULL) AS held
  FROM am
  LEFT JOIN user_dim_changes c ON am.uid = c.uid AND c.changed_at <= am.ts
  GROUP BY am.partition, am."offset"),
l AS (SELECT uid, max_by(coalesce(age, 0), (changed_at, change_id)) AS latest
  FROM user_dim_changes
  GROUP BY uid),
b AS (SELECT coalesce(h.held, a.age, 0) AS age_then, coalesce(l.latest, a.age, 0) AS age_now, amount
  FROM h
  LEFT JOIN a ON h.uid = a.uid
  LEFT JOIN l ON h.uid = l.uid)
SELECT CAST(age AS INTEGER) AS age, CAST(sum(counted) AS DECIMAL(38,10)) AS counted, CAST(sum(restated) AS DECIMAL(38,10)) AS restated
FROM (SELECT age_then AS age, amount AS counted, 0 AS restated FROM b UNION ALL SELECT age_now, 0, amount FROM b)
GROUP BY age
