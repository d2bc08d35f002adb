-- uses: typed_messages
SELECT kafka_partition, kafka_offset, symbol, event_time, source AS strategy, action, confidence,
       price AS signal_price, quantity
FROM typed_messages
WHERE topic = 'vn-trading-signals'
