WITH rec AS (
  SELECT DISTINCT "partition", "offset", arrival_ts, value FROM user_event_log
),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j FROM rec
),
events AS (
  SELECT "partition", "offset", arrival_ts,
         j->>'userID' AS userID, j->>'eventTime' AS eventTime, j->>'eventType' AS eventType,
         CASE WHEN json_type(j->'productID') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(j->>'productID', '-?[0-9]+')
              THEN try_cast(j->>'productID' AS INTEGER) END AS productID
  FROM parsed
),
versions AS (
  SELECT doc_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS written_at, -1 AS seq, source FROM user_docs
  UNION ALL SELECT doc_id, written_at, seq, source FROM user_doc_updates
),
matched AS (
  SELECT e.*, v.source,
         row_number() OVER (PARTITION BY e."partition", e."offset" ORDER BY v.written_at DESC, v.seq DESC) AS place
  FROM events e LEFT JOIN versions v ON e.userID = v.doc_id AND v.written_at <= e.arrival_ts
  WHERE e.productID IS NOT NULL
)
SELECT "partition", "offset", userID, eventTime, eventType, productID,
       CASE WHEN json_type(source::JSON->'age') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
              AND regexp_full_match(source::JSON->>'age', '-?[0-9]+')
         THEN try_cast(source::JSON->>'age' AS INTEGER) END AS age
FROM matched WHERE place = 1
