-- uses: typed_messages
SELECT kafka_partition, kafka_offset, symbol, event_time, source, event_type, severity,
       if(json_type(data, 'details') = 'OBJECT', data ->> 'details', NULL) AS details
FROM typed_messages
WHERE topic = 'vn-risk-events'
