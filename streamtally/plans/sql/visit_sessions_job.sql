WITH parsed AS (
  SELECT DISTINCT "partition", "offset", CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j FROM visit_log
),
visits AS (
  SELECT j->>'name' AS name, j->>'bizID' AS bizID, try_cast(j->>'timeLong' AS BIGINT) AS ms FROM parsed
  WHERE json_type(j->'timeLong') IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(j->>'timeLong', '-?[0-9]+')
),
steps AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY name ORDER BY ms) AS step FROM visits WHERE name IS NOT NULL AND ms IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN step < 1800000 THEN 0 ELSE 1 END) OVER (PARTITION BY name ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session FROM steps
)
SELECT name, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS visits, count(DISTINCT bizID) AS businesses
FROM numbered GROUP BY name, session
