-- uses: timed_ticks
SELECT symbol, event_time, source, close_price, volume, value, count(*) OVER same_tick AS reports
FROM timed_ticks
WINDOW same_tick AS (PARTITION BY symbol, event_time)
QUALIFY row_number() OVER (same_tick ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
