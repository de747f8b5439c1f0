SELECT field, arg_max(value, seq) AS value FROM hash_updates
WHERE field IS NOT NULL AND value IS NOT NULL GROUP BY field
