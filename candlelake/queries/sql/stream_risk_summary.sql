-- uses: risk_messages
SELECT severity, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(*) AS event_count,
       list_sort(list_distinct(list(event_type))) AS event_types,
       list_sort(list_distinct(list(symbol))) AS affected_symbols
FROM risk_messages
WHERE event_time IS NOT NULL
GROUP BY ALL
