WITH rec AS (SELECT DISTINCT "partition", "offset", arrival_ts, value FROM metric_log)
SELECT * FROM rec WHERE value IS NULL
   OR "offset" = (SELECT min(r2."offset") FROM rec r2 WHERE r2."partition" = rec."partition" AND r2.value = rec.value)
