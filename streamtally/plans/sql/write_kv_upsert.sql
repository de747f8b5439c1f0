WITH w AS (
  SELECT 'last:' || user_id AS key, CAST(arg_max(ts_ms, seq) AS VARCHAR) AS value FROM activity_pings GROUP BY user_id
)
SELECT key, value FROM w
UNION ALL
SELECT key, value FROM store_snapshot WHERE key NOT IN (SELECT key FROM w)
