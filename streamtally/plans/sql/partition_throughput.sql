WITH rec AS (SELECT DISTINCT "partition", "offset", arrival_ts, value FROM metric_log),
m AS (SELECT *, epoch_us(arrival_ts) // 1000 AS ms FROM rec)
SELECT make_timestamp((ms - ms % 60000) * 1000) AS window_start, make_timestamp((ms - ms % 60000 + 60000) * 1000) AS window_end, "partition", count(*) AS records,
       CAST(sum(coalesce(octet_length(encode(value)), 0)) AS BIGINT) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM m GROUP BY ALL
