-- uses: typed_messages
SELECT message_type AS kind, (row_number() OVER (PARTITION BY message_type ORDER BY arrival))::INT AS place,
       symbol, source, event_time,
       if(kind = 'signal', coalesce(action, 'HOLD'), NULL) AS action,
       if(kind = 'signal', coalesce(confidence, 0), NULL) AS confidence,
       if(kind = 'risk', coalesce(event_type, 'unknown'), NULL) AS event_type,
       if(kind = 'risk', coalesce(severity, 'INFO'), NULL) AS severity
FROM (
    SELECT * FROM typed_messages
    WHERE is_sound AND (topic = 'vn-trading-signals' AND message_type = 'signal'
                        OR topic = 'vn-risk-events' AND message_type = 'risk')
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY arrival DESC) <= if(message_type = 'risk', 50, 100)
)
