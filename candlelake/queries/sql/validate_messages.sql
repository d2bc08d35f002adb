-- uses: envelopes
SELECT topic, kafka_partition, kafka_offset, errors = '' AS is_valid, errors
FROM (
    SELECT *, CASE
        WHEN topic NOT IN ('vn-market-ticks', 'vn-market-bars', 'vn-market-indices',
                           'vn-trading-signals', 'vn-risk-events') THEN 'topic'
        WHEN body IS NULL THEN 'json'
        ELSE concat_ws(',', if(source IS NULL, 'source', NULL), if(symbol IS NULL, 'symbol', NULL),
                       if(json_type(body, 'timestamp') = 'VARCHAR', NULL, 'timestamp'),
                       if(message_type IS NULL, 'message_type', NULL), if(data IS NULL, 'data', NULL),
                       if(json_type(body, 'sequence_id') NOT LIKE '%BIGINT', 'sequence_id', NULL))
        END AS errors
    FROM envelopes
)
