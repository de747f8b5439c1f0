WITH rec AS (SELECT DISTINCT "partition", "offset", arrival_ts, value FROM metric_log),
s AS (SELECT "partition", min("offset") + 1000 AS start FROM rec GROUP BY ALL)
SELECT rec.* FROM rec JOIN s USING ("partition") WHERE rec."offset" >= s.start
