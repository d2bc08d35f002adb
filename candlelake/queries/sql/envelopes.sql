-- Every message with its typed envelope fields, its data if that is an object, and whether it is sound.
SELECT *,
       if(json_type(body, 'source') = 'VARCHAR', body ->> 'source', NULL) AS source,
       if(json_type(body, 'symbol') = 'VARCHAR', body ->> 'symbol', NULL) AS symbol,
       if(json_type(body, 'message_type') = 'VARCHAR', body ->> 'message_type', NULL) AS message_type,
       if(regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?'),
          TRY_CAST(body ->> 'timestamp' AS TIMESTAMP), NULL) AS event_time,
       if(json_type(body, 'sequence_id') LIKE '%BIGINT', (body ->> 'sequence_id')::BIGINT, NULL) AS sequence_id,
       if(json_type(body, 'data') = 'OBJECT', json_extract(body, 'data'), NULL) AS data,
       source || symbol || message_type IS NOT NULL AND event_time IS NOT NULL AND data IS NOT NULL
           AND (sequence_id IS NOT NULL OR (body ->> 'sequence_id') IS NULL) AS is_sound
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
    FROM market_messages
)
