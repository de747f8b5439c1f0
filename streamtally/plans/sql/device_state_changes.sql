WITH h AS (
  SELECT field, seq, value, lag(value) OVER (PARTITION BY field ORDER BY seq) AS prev,
         row_number() OVER (PARTITION BY field ORDER BY seq) AS rn
  FROM hash_updates WHERE field IS NOT NULL AND value IS NOT NULL
)
SELECT field, count(*) AS writes, CAST(sum(CASE WHEN rn > 1 AND value <> prev THEN 1 ELSE 0 END) AS BIGINT) AS changes,
       arg_max(value, seq) AS last_value
FROM h GROUP BY field
