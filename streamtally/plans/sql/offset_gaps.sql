WITH o AS (SELECT DISTINCT "partition", "offset" FROM metric_log),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM o)
SELECT "partition", "offset" AS after_offset, nxt AS next_offset, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
