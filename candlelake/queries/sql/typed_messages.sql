-- uses: envelopes
-- Every message with the fields of its data, null where they are mistyped.
SELECT *,
       if(json_type(data, 'open_price') ~ 'U?BIGINT|DOUBLE', data ->> 'open_price', NULL)::DOUBLE AS open_price,
       if(json_type(data, 'high_price') ~ 'U?BIGINT|DOUBLE', data ->> 'high_price', NULL)::DOUBLE AS high_price,
       if(json_type(data, 'low_price') ~ 'U?BIGINT|DOUBLE', data ->> 'low_price', NULL)::DOUBLE AS low_price,
       if(json_type(data, 'close_price') ~ 'U?BIGINT|DOUBLE', data ->> 'close_price', NULL)::DOUBLE
           AS close_price,
       if(json_type(data, 'volume') ~ 'U?BIGINT', data ->> 'volume', NULL)::BIGINT AS volume,
       if(json_type(data, 'value') ~ 'U?BIGINT|DOUBLE', data ->> 'value', NULL)::DOUBLE AS value,
       if(json_type(data, 'confidence') ~ 'U?BIGINT|DOUBLE', data ->> 'confidence', NULL)::DOUBLE AS confidence,
       if(json_type(data, 'price') ~ 'U?BIGINT|DOUBLE', data ->> 'price', NULL)::DOUBLE AS price,
       if(json_type(data, 'quantity') ~ 'U?BIGINT', data ->> 'quantity', NULL)::BIGINT AS quantity,
       if(json_type(data, 'action') = 'VARCHAR', data ->> 'action', NULL) AS action,
       if(json_type(data, 'strategy') = 'VARCHAR', data ->> 'strategy', NULL) AS strategy,
       if(json_type(data, 'event_type') = 'VARCHAR', data ->> 'event_type', NULL) AS event_type,
       if(json_type(data, 'severity') = 'VARCHAR', data ->> 'severity', NULL) AS severity,
       row_number() OVER (ORDER BY kafka_timestamp, topic, kafka_partition, kafka_offset) AS arrival
FROM envelopes
