-- uses: timed_risk_events
-- What readers get back from the published bars, signals and risk events, without the payload's text.
SELECT 'vn-market-bars' AS topic, symbol || '-1D' AS message_key, 'bar' AS message_type,
       'aggregated' AS source, symbol, trade_date::TIMESTAMP AS event_time
FROM daily_prices
UNION ALL
SELECT 'vn-trading-signals', symbol, 'signal', coalesce(strategy_name, 'strategy'), symbol, signal_time
FROM trading_signals
WHERE symbol IS NOT NULL AND signal_time IS NOT NULL
UNION ALL
SELECT 'vn-risk-events', if(symbol <> '', symbol, event_type), 'risk', 'risk_manager',
       if(symbol <> '', symbol, 'PORTFOLIO'), event_timestamp
FROM timed_risk_events
WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
