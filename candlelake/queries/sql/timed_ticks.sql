-- uses: valid_ticks
-- The valid ticks that have a time, numbered in market order.
SELECT t.*, kafka_timestamp,
       row_number() OVER (ORDER BY event_time, sequence_id NULLS FIRST, kafka_partition, kafka_offset) AS tick
FROM valid_ticks t JOIN market_messages USING (kafka_partition, kafka_offset)
WHERE topic = 'vn-market-ticks' AND event_time IS NOT NULL
