WITH rec0 AS (SELECT DISTINCT "partition", "offset", arrival_ts, value FROM visit_log),
rec AS (SELECT * FROM rec0 WHERE value IS NULL OR "offset" = (SELECT min(r2."offset") FROM rec0 r2 WHERE r2."partition" = rec0."partition" AND r2.value = rec0.value)),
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
SELECT make_timestamp((event_ms - event_ms % 2000) * 1000) AS window_start, make_timestamp((event_ms - event_ms % 2000 + 2000) * 1000) AS window_end, name, count(*) AS count FROM visits GROUP BY ALL
