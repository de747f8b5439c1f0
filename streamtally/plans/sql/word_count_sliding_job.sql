WITH tokens AS (
  SELECT file_name, line_no, arrival_ts, epoch_us(arrival_ts) // 1000 AS ms,
         CASE WHEN length(line) > 0 AND length(regexp_replace(line, ',+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
  FROM line_files
),
words AS (
  SELECT file_name, line_no, ms, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM tokens
),
starts AS (SELECT w.*, ms - ms % 1000 - k * 1000 AS ws FROM words w, range(0, 2) AS r(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end, word, count(*) AS count
FROM starts GROUP BY ALL
