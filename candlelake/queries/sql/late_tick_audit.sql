-- uses: timed_ticks
SELECT kafka_partition, kafka_offset, symbol, event_time, volume,
       max(event_time) OVER (
           ORDER BY epoch_us(kafka_timestamp) // 10000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) - INTERVAL 2 MINUTE AS watermark,
       (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM timed_ticks
QUALIFY date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark
