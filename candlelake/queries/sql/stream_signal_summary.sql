-- uses: stream_signals
SELECT strategy, date_trunc('hour', event_time) AS window_start, count(*) AS signal_count,
       avg(confidence) AS avg_confidence, count(*) FILTER (action = 'BUY') AS buy_signals,
       count(*) FILTER (action = 'SELL') AS sell_signals, count(*) FILTER (action = 'HOLD') AS hold_signals
FROM stream_signals
WHERE event_time IS NOT NULL
GROUP BY ALL
