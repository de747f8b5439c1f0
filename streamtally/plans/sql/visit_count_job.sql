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
),
marked AS (
  SELECT *,
         max(event_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM visits
),
flagged AS (
  SELECT *, coalesce(event_ms - (event_ms % 2000 + 2000) % 2000 + 2000 - 1 <= prior_max, false) AS late
  FROM marked
),
counts AS (SELECT make_timestamp((event_ms - event_ms % 2000) * 1000) AS window_start, make_timestamp((event_ms - event_ms % 2000 + 2000) * 1000) AS window_end, name, count(*) AS count FROM flagged WHERE NOT late GROUP BY ALL)
SELECT window_start, window_end, name, count, '(' || coalesce(name, 'null') || ',' || CAST(count AS VARCHAR) || ')' AS line
FROM counts
