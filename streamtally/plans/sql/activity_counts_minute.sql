WITH m AS (SELECT *, epoch_us(arrival_ts) // 1000 AS ms FROM activity_pings)
SELECT make_timestamp((ms - ms % 60000) * 1000) AS window_start, make_timestamp((ms - ms % 60000 + 60000) * 1000) AS window_end, user_id, count(*) AS count FROM m GROUP BY ALL
