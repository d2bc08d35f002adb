-- uses: envelopes
SELECT topic, date_trunc('minute', kafka_timestamp) AS window_start, count(*) AS messages,
       count(*) FILTER (NOT is_sound) AS failed, count(*) FILTER (latency > 5000) AS slow,
       avg(latency) AS avg_latency_ms, max(latency) AS max_latency_ms,
       failed * 20 > messages AS error_alert, count(*) FILTER (latency > 10000) > 0 AS lag_alert
FROM (
    SELECT *, if(is_sound, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1000, NULL) AS latency
    FROM envelopes
)
GROUP BY topic, window_start
