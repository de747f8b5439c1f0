WITH tokens AS (
  SELECT file_name, line_no, arrival_ts, epoch_us(arrival_ts) // 1000 AS ms,
         CASE WHEN length(line) > 0 AND length(regexp_replace(line, ',+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS words
  FROM line_files
),
words AS (
  SELECT file_name, line_no, ms, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM tokens
)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, word FROM words
