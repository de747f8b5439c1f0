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
docs AS (
  SELECT doc_id,
         CASE WHEN json_type(source::JSON->'age') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(source::JSON->>'age', '-?[0-9]+')
              THEN try_cast(source::JSON->>'age' AS INTEGER) END AS age
  FROM user_docs
),
enriched AS (
  SELECT e.*, d.age FROM events e LEFT JOIN docs d ON e.userID = d.doc_id WHERE e.productID IS NOT NULL
)
SELECT "partition", "offset", userID, eventTime, eventType, productID, age FROM enriched
