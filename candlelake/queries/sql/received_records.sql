-- uses: timed_risk_events
-- What a reader gets back from whole signal and risk messages, without the payload's text.
SELECT 'vn-trading-signals' AS topic, symbol, signal_time AS event_time, signal_id AS record_id,
       strategy_name AS strategy, signal_type AS action, nullif(confidence, 'NaN') AS confidence,
       nullif(market_price, 'NaN') AS price, nullif(stop_loss, 'NaN') AS stop_loss,
       nullif(take_profit, 'NaN') AS take_profit, expires_at
FROM trading_signals
WHERE symbol IS NOT NULL AND signal_time IS NOT NULL
UNION ALL BY NAME
SELECT 'vn-risk-events' AS topic, if(symbol <> '', symbol, 'PORTFOLIO') AS symbol, event_timestamp AS event_time,
       event_id AS record_id, strategy, event_type, severity, risk_metric,
       nullif(current_value, 'NaN') AS current_value, nullif(threshold_value, 'NaN') AS threshold_value,
       description, is_resolved
FROM timed_risk_events
WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL
