-- uses: typed_messages
SELECT kafka_partition, kafka_offset, symbol, event_time, source, sequence_id,
       open_price, high_price, low_price, close_price, volume, value
FROM typed_messages
WHERE topic = 'vn-market-ticks' AND message_type = 'tick' AND symbol IS NOT NULL
  AND close_price > 0 AND volume >= 0
