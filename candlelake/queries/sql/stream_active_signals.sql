-- uses: typed_messages
SELECT symbol, event_time, source, coalesce(action, 'HOLD') AS action, coalesce(confidence, 0) AS confidence,
       coalesce(price, 0) AS price, coalesce(quantity, 0) AS quantity, coalesce(strategy, 'unknown') AS strategy
FROM typed_messages
WHERE is_sound AND message_type = 'signal' AND topic = 'vn-trading-signals'
QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol)
