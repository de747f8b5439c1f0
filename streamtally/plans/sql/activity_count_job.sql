WITH m AS (SELECT *, epoch_us(arrival_ts) // 1000 AS ms FROM activity_pings)
SELECT user_id, make_timestamp((ms - ms % 2000) * 1000) AS window_start, make_timestamp((ms - ms % 2000 + 2000) * 1000) AS window_end, count(*) AS count FROM m GROUP BY ALL
