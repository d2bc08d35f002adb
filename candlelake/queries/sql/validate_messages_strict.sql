-- uses: typed_messages
SELECT topic, kafka_partition, kafka_offset, error IS NULL AS is_valid, error
FROM (
    SELECT *, CASE
        WHEN NOT is_sound OR sequence_id < 0
             OR len(json_keys(body)) <> if(sequence_id IS NULL, 5, 6) THEN 'envelope'
        WHEN topic NOT IN ('vn-market-indices', 'vn-risk-events') AND symbol !~ '^[A-Z]{3,4}$' THEN 'symbol'
        WHEN NOT CASE topic
            WHEN 'vn-trading-signals' THEN message_type = 'signal'
            WHEN 'vn-risk-events' THEN message_type = 'risk' AND source = 'risk_manager'
            ELSE message_type IN ('tick', 'bar', 'index', 'signal', 'risk') END THEN 'type'
        WHEN CASE topic
            WHEN 'vn-trading-signals' THEN
                action IN ('BUY', 'SELL', 'HOLD') AND confidence BETWEEN 0 AND 1
                AND (price >= 0 OR NOT json_exists(data, 'price'))
                AND (quantity >= 0 OR NOT json_exists(data, 'quantity'))
                AND coalesce(json_type(data, 'strategy'), 'VARCHAR') = 'VARCHAR'
                AND coalesce(json_type(data, 'indicators'), 'OBJECT') = 'OBJECT'
            WHEN 'vn-risk-events' THEN
                event_type IN ('POSITION_LIMIT_BREACH', 'STOP_LOSS_TRIGGERED', 'DRAWDOWN_ALERT',
                               'VOLATILITY_SPIKE', 'CORRELATION_BREAKDOWN', 'LIQUIDITY_WARNING')
                AND severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
                AND coalesce(json_type(data, 'details'), 'OBJECT') = 'OBJECT'
                AND coalesce(json_type(data, 'metrics'), 'OBJECT') = 'OBJECT'
                AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(data, [
                    '$.metrics.var_1d', '$.metrics.var_5d', '$.metrics.drawdown',
                    '$.metrics.volatility', '$.metrics.beta'
                ]))
            ELSE close_price >= 0 AND volume >= 0
                AND (open_price >= 0 OR NOT json_exists(data, 'open_price'))
                AND (high_price >= 0 OR NOT json_exists(data, 'high_price'))
                AND (low_price >= 0 OR NOT json_exists(data, 'low_price'))
                AND (value >= 0 OR NOT json_exists(data, 'value'))
                AND (topic <> 'vn-market-bars' OR coalesce(json_type(data, 'timeframe'), 'VARCHAR') = 'VARCHAR')
            END IS NOT TRUE THEN 'data'
        END AS error
    FROM typed_messages
    WHERE topic IN ('vn-market-ticks', 'vn-market-bars', 'vn-market-indices',
                    'vn-trading-signals', 'vn-risk-events')
)
