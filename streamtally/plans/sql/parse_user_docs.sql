SELECT doc_id,
       CASE WHEN json_type(source::JSON->'age') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                 AND regexp_full_match(source::JSON->>'age', '-?[0-9]+')
            THEN try_cast(source::JSON->>'age' AS INTEGER) END AS age,
       source::JSON->>'city' AS city, source::JSON->>'tier' AS tier
FROM user_docs
