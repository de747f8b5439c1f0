SELECT DISTINCT "partition", "offset", arrival_ts, value FROM visit_log
WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
