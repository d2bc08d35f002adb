-- uses: timed_risk_events
-- The date of every row of four tables, with the ages at which it turns cold and expires.
SELECT 'market_points' AS table_name, data_timestamp::DATE AS data_date, 7 AS cold_age, 30 AS expiry_age
FROM market_points
UNION ALL SELECT 'daily_prices', trade_date, 90, 365 FROM daily_prices
UNION ALL SELECT 'trading_signals', signal_time::DATE, 30, 90 FROM trading_signals
UNION ALL SELECT 'risk_events', event_timestamp::DATE, NULL, 730 FROM timed_risk_events
