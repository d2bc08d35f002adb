-- uses: timed_ticks
SELECT symbol, window_start, volume, avg(volume) OVER earlier AS usual_volume,
       volume / usual_volume AS volume_ratio
FROM (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, sum(volume)::BIGINT AS volume
    FROM timed_ticks
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY usual_volume > 0 AND volume * count(*) OVER earlier > 5 * sum(volume) OVER earlier
