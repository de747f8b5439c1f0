WITH rec AS (SELECT DISTINCT "partition", "offset", value FROM visit_log),
p AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM rec)
SELECT "partition", "offset",
       CASE WHEN value IS NULL OR value = '' OR value = 'null' THEN 0
            WHEN json_type(j) = 'OBJECT' THEN coalesce(CASE WHEN json_type(j->'timeLong') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                  AND regexp_full_match(j->>'timeLong', '-?[0-9]+') THEN try_cast(j->>'timeLong' AS BIGINT) END, 0) END AS event_ms
FROM p
