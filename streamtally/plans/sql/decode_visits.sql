WITH rec AS (
  SELECT DISTINCT "partition", "offset", arrival_ts, value FROM visit_log
),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM rec
),
visits AS (
  SELECT "partition", "offset", arrival_ts,
         coalesce(CASE WHEN json_type(j->'timeLong') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                        AND regexp_full_match(j->>'timeLong', '-?[0-9]+')
                       THEN try_cast(j->>'timeLong' AS BIGINT) END, 0) AS event_ms,
         j->>'name' AS name, j->>'bizID' AS bizID, j->>'time' AS "time", j->>'message' AS message
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
)
SELECT "partition", "offset", event_ms AS timeLong, name, bizID, "time", message FROM visits
