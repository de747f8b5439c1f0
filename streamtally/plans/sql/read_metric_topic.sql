SELECT DISTINCT "partition", "offset", arrival_ts, value FROM metric_log
